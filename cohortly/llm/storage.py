"""Intermediate tables in the cluster's shared checkpoint folder, and column helpers used by several operators."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortly.sources.sinks import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that no earlier run has used."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: after the loss of an executor, later stages read the
    files again and recompute nothing. It also lets adaptive execution see the
    real size of each side of a later join, and split its skewed partitions.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _stored.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Folders written by ``store`` since the innermost ``stored_tables`` began; outside of one, none is remembered.
_stored: ContextVar[list[str]] = ContextVar("stored", default=deque(maxlen=0))


class StoredTables:
    """Folders of the tables stored while this is in force."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def remove_all_but_last(self) -> None:
        """Delete the tables that only led to the last one."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self.folders[:-1]:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        del self.folders[:-1]


@contextmanager
def stored_tables(spark: SparkSession) -> Iterator[StoredTables]:
    """Keeps account of the tables stored by this thread, so that a long job can remove those it needs no more."""
    tables = StoredTables(spark)
    before = _stored.set(tables.folders)
    try:
        yield tables
    finally:
        _stored.reset(before)


def held_out(doc_id: str, modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``modulus``. A null id trains."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(digest % modulus == remainder, F.lit(False))
