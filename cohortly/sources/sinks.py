"""Where results are stored: a warehouse folder of Parquet tables, CSV exports and checkpoints.

A stored table is written whole and read back, so the returned DataFrame no
longer depends on the lineage that built it: a lost executor recomputes from the
stored files, not from the raw tables. Each version has a folder of its own, so
results read from an earlier version stay readable after a rebuild. The session
catalog knows each table by a permanent name, which always leads to its latest
version.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortly.sources.raw import CSV_OPTIONS
from cohortly.sources.state import committed_folders, write_committed


def warehouse_root(spark: SparkSession) -> str:
    """The session's shared warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Falls back to a folder beside the warehouse only when the setting is unset,
    which is the case in local runs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return os.path.join(warehouse_root(spark), "_checkpoints")


class Warehouse:
    """Named Parquet tables under ``<root>/<namespace>/<name>``, a folder per version.

    ``store`` adds a version and points the catalog's table ``<namespace>.<name>``
    to it, so any session that shares the catalog reads it by that name; it also
    registers a temporary view of the plain name. ``read`` finds the latest
    complete version by its folder, also where no catalog outlives the session.
    Old versions are left for the warehouse's owner to remove once nothing reads
    them; ``old_versions`` lists them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or warehouse_root(spark)

    def path(self, name: str, namespace: str = "marts") -> str:
        return os.path.join(self.root, namespace, name)

    def store(self, df: DataFrame, name: str, namespace: str = "marts") -> DataFrame:
        version = f"{self.path(name, namespace)}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        write_committed(df, version)
        stored = self.spark.read.parquet(version)
        stored.createOrReplaceTempView(name)
        name_table(stored, f"`{namespace}`.`{name}`", version)
        return stored

    def _versions(self, name: str, namespace: str) -> list[str]:
        path = self.path(name, namespace)
        return [f"{path}/{version}" for version in committed_folders(self.spark, path)]

    def read(self, name: str, namespace: str = "marts") -> DataFrame:
        versions = self._versions(name, namespace)
        if not versions:
            raise FileNotFoundError(f"no stored table {self.path(name, namespace)}")
        return self.spark.read.parquet(versions[-1])

    def old_versions(self, name: str, namespace: str = "marts") -> list[str]:
        """Folders of all complete versions but the latest."""
        return self._versions(name, namespace)[:-1]


def name_table(stored: DataFrame, table: str, folder: str) -> None:
    """Make ``table``, given as schema and name, lead to the stored rows in ``folder``, whatever it led to before.

    Its files stay where they are. While the columns stay the same, a reader finds
    either the old rows or the new ones at any moment.
    """
    spark = stored.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.split('.')[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    create = f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{location}'"
    spark.sql(create)
    if spark.table(table).schema != stored.schema:
        # The table of an earlier version: dropping it removes the name only.
        spark.sql(f"DROP TABLE {table}")
        spark.sql(create)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for SQL use without storing it."""
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write the chosen columns, in order, as a CSV folder with a header, replacing an earlier export.

    Values are written losslessly: padding kept, null as an empty field, empty
    text as "", timestamps with microseconds.
    """
    (
        df.select(*columns)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )
