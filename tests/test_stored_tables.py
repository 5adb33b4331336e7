"""Stored tables found by name, and users erased from them; the tables and users are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from cohortly.plans import warehouse
from cohortly.plans.tables import Tables
from cohortly.sources.schemas import RAW_TABLES
from cohortly.sources.sinks import Warehouse
from tests.conftest import data_root

DAY = dt.datetime(2026, 3, 2, 10)


def rows(df):
    return Counter(map(tuple, df.collect()))


def write_tables(spark, folder: str, users: list[str | None]) -> str:
    """The four raw tables with a sign-up, two events, a payment and an enrolment per user."""
    events = [(f"e{i}{step}", u, step, DAY, DAY) for i, u in enumerate(users) for step in ("page_view", "checkout_complete")]
    made = {
        "app_users": [(u, DAY.date(), "DE", "free", None) for u in users],
        "event_log": events,
        "payments": [(f"t{i}", u, DAY, 10.0, "completed") for i, u in enumerate(users)],
        "experiment_assignments": [(u, "checkout_flow_b", ("control", "treatment")[i % 2], DAY) for i, u in enumerate(users)],
    }
    for name, data in made.items():
        spark.createDataFrame(data, RAW_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_another_session_reads_tables_by_name(spark):
    for scale in ("sf0.001", "odd", "odd"):
        folder = os.path.join(data_root(), scale)
        described = warehouse.warehouse_catalog(spark, folder).collect()
        other = spark.newSession()
        assert len(described) == 40
        marts = Tables(spark, folder).marts()
        for table in RAW_TABLES:
            assert rows(other.table(f"raw.{table}")) == rows(spark.read.parquet(f"{folder}/{table}.parquet"))
        for mart, wanted in marts.items():
            assert other.table(f"marts.{mart}").columns == wanted.columns
            assert rows(other.table(f"marts.{mart}")) == rows(wanted)
        for r in described:
            table = other.table(f"{r['table_schema']}.{r['table_name']}")
            assert table.columns[r["position"] - 1] == r["column_name"]
            assert (r["row_count"], r["null_count"]) == (table.count(), table.where(table[r["column_name"]].isNull()).count())


def test_a_name_follows_changed_columns_and_awkward_folders(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "it's a folder"))
    store.store(spark.range(3), "followed", namespace="scratch")
    earlier = spark.table("scratch.followed")
    store.store(spark.createDataFrame([("a", 1)], "`odd name` string, n int"), "followed", namespace="scratch")
    assert rows(spark.newSession().table("scratch.followed")) == Counter([("a", 1)])
    assert earlier.count() == 3 and len(store.old_versions("followed", "scratch")) == 1


# A null id, one that differs in case and one with a space are other users.
USERS = ["u1", "u07", "U07", "u07 ", None, "u2", "u07", "u107"]


class Stopped(Exception):
    pass
