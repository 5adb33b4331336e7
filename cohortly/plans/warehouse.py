"""Whole-warehouse jobs: loading raw tables, the batch build, the dashboard refresh and exports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortly.operators import quality, reports
from cohortly.plans.jobs import quality_relations
from cohortly.plans.tables import StoredTables, Tables
from cohortly.sources.raw import raw_path, read_csv, row_counts
from cohortly.sources.schemas import EVENT_LOG, RAW_TABLES, SESSIONIZED_EVENTS
from cohortly.sources.sinks import Warehouse, export_csv, publish_view

MARTS = ("funnel_conversion", "retention_cohorts", "user_ltv", "cohort_ltv", "experiment_results")


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def read_declared(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw Parquet file and fail unless its columns and types are exactly the declared ones."""
    declared = RAW_TABLES[table]
    df = spark.read.parquet(raw_path(data_dir, table))
    found = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    wanted = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if found != wanted:
        raise SchemaMismatch(f"{table}: file has {found}, declared {wanted}")
    return df


def load_raw_tables(spark: SparkSession, data_dir: str, namespace: str = "raw") -> dict[str, DataFrame]:
    """Replace each raw table of the namespace whole with the file's rows, values untouched."""
    warehouse = Warehouse(spark)
    return {
        table: warehouse.store(read_declared(spark, data_dir, table), table, namespace=namespace)
        for table in RAW_TABLES
    }


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw files into the ``raw`` namespace and report the stored row counts."""
    return row_counts(load_raw_tables(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> tuple[Tables, dict[str, DataFrame], DataFrame]:
    """Clean, sessionize, store the five marts and the quality report.

    Cleaned tables are published as views. Sessions are stored once (lineage
    cut) because four results read them; the marts are stored whatever the
    checks say, and the report is stored beside them.
    """
    warehouse = Warehouse(spark)
    t = Tables(spark, data_dir, store_sessions=True)
    for name, df in (
        ("clean_users", t.users),
        ("clean_events", t.events),
        ("clean_transactions", t.transactions),
        ("clean_assignments", t.assignments),
    ):
        publish_view(df, name)
    publish_view(t.sessions, "sessionize_events")
    marts = t.store_marts()
    report = warehouse.store(quality.quality_report(quality_relations(t, marts)), "quality_report")
    return t, marts, report


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch build and return one ``(relation, row_count)`` row per built relation."""
    t, marts, _ = build_warehouse(spark, data_dir)
    relations = {
        "clean_users": t.users,
        "clean_events": t.events,
        "clean_transactions": t.transactions,
        "clean_assignments": t.assignments,
        "sessionize_events": t.sessions,
        **marts,
    }
    counts = row_counts(relations)
    return counts.select(F.col("table_name").alias("relation"), "row_count")


def describe_tables(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """One row per column of the named ``(schema, table)`` pairs: its place, the table's rows and the column's nulls."""
    parts = []
    for schema, table in tables:
        df = spark.table(f"`{schema}`.`{table}`")
        # One pass over the table gives all its counts, which then become a row per column.
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
        columns = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), n.alias("null_count")) for i, (c, n) in enumerate(zip(df.columns, nulls), 1)]
        counted = df.agg(F.count("*").alias("row_count"), F.array(*columns).alias("columns"))
        parts.append(counted.select(F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "row_count", F.inline("columns")))
    order = ["table_schema", "table_name", "column_name", "position", "row_count", "null_count"]
    return reduce(DataFrame.unionByName, parts).select(*order)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw tables and marts under permanent names, and describe them as another session finds them.

    The other session knows only schemas and names. The description is stored as a
    report, so that it belongs to the calling session.
    """
    load_raw_tables(spark, data_dir)
    StoredTables(spark, store_sessions=True).store_marts()
    names = [("raw", table) for table in RAW_TABLES] + [("marts", mart) for mart in MARTS]
    return Warehouse(spark).store(describe_tables(spark.newSession(), names), "warehouse_catalog", namespace="reports")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the marts, write the four display tables, return the headline row.

    Every display and headline figure is read from the stored marts.
    """
    warehouse = Warehouse(spark)
    t = Tables(spark, data_dir, store_sessions=True)
    marts = t.store_marts()
    displays = (
        ("funnel_report", reports.funnel_report(marts["funnel_conversion"])),
        ("retention_curves", reports.retention_curves(marts["retention_cohorts"])),
        ("ltv_report", reports.ltv_report(marts["cohort_ltv"])),
        ("experiment_report", reports.experiment_report(marts["experiment_results"])),
    )
    for name, df in displays:
        # One file per display table keeps its row order when read back.
        warehouse.store(df.coalesce(1), name, namespace="reports")
    summary = reports.funnel_summary(marts["funnel_conversion"])
    uplift = reports.experiment_uplift(marts["experiment_results"])
    # Both are single rows; stacking them and taking each column's non-null
    # value gives the joined row without a join.
    stacked = summary.unionByName(uplift, allowMissingColumns=True)
    columns = ["page_views", "completions", "overall_conversion", "treatment_rate", "control_rate", "uplift_points"]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def export_sessions_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write sessionized events to a CSV folder (header, fixed column order) and read it back."""
    columns = ["event_id", "user_id", "event_name", "event_timestamp", "session_id"]
    target = path or os.path.join(Warehouse(spark).root, "exports", "sessions_csv")
    export_csv(Tables(spark, data_dir).sessions, target, columns)
    return read_csv(spark, target, SESSIONIZED_EVENTS)


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read event_log delivered as a CSV folder under its declared schema, failing on mismatch."""
    return read_csv(spark, path, EVENT_LOG)
