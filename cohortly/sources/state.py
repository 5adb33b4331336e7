"""Stored tables that grow batch by batch and are merged when they are read.

A ``BatchLog`` keeps each batch's rows in a folder of their own and never
touches an earlier folder. A folder counts from the moment its marker file
exists, so a job can stop at any point: what was committed stays, and what was
not is written again. Each batch is one ordinary distributed write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# With more folders than this, the next batch first merges the older ones into one.
FOLD_AFTER = 50
_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_committed(df: DataFrame, folder: str) -> None:
    """Write a new folder of Parquet files, then mark it as complete.

    Much of what is stored are random ids, which Zstandard packs and Snappy doesn't.
    """
    df.write.option("compression", "zstd").parquet(folder)
    marker, fs = _fs(df.sparkSession, f"{folder}/{_MARKER}")
    fs.create(marker, True).close()


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete folders under ``root``, in order."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(n for n in names if fs.exists(_fs(spark, f"{root}/{n}/{_MARKER}")[0]))


def latest_per(*key: str) -> Callable[[DataFrame], DataFrame]:
    """A merge in which a key's rows from its last batch replace its earlier ones."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*key).agg(F.max("batch").alias("batch"))
        return rows.join(newest, [*key, "batch"], "left_semi")

    return merge


class BatchLog:
    """Rows of numbered batches under ``path``; ``merge`` reduces those of several batches to the ones that count.

    Writing a batch number again is harmless if its rows are the same: one of
    the copies is read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.names = schema.names
        self.schema = StructType([*schema.fields, StructField("batch", LongType())])
        self.merge = merge

    def _folders(self) -> dict[int, str]:
        """A folder per batch, from the last one that also holds all batches before it."""
        found: dict[int, str] = {}
        for name in committed_folders(self.spark, self.path):
            batch, kind, _ = name.split("-")
            if kind == "all":
                found = {b: n for b, n in found.items() if b > int(batch)}
            found.setdefault(int(batch), name)
        return found

    def next_batch(self) -> int:
        return max(self._folders(), default=-1) + 1

    def _rows(self, folders: list[str], merged: bool = True) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])
        return self.merge(rows) if merged else rows

    def read(self, merged: bool = True) -> DataFrame:
        """The rows of all complete batches, merged or as they were stored."""
        return self._rows(list(self._folders().values()), merged).select(*self.names)

    def _new_folder(self, batch: int) -> str:
        """A folder for the batch, after earlier ones are folded if they are many."""
        older = {b: name for b, name in self._folders().items() if b < batch}
        if len(older) > FOLD_AFTER:
            write_committed(self._rows(list(older.values())), f"{self.path}/{max(older):012d}-all-{uuid.uuid4().hex}")
        return f"{self.path}/{batch:012d}-one-{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store a batch and return its stored rows."""
        folder = self._new_folder(batch)
        write_committed(rows.select(*self.names, F.lit(batch).cast("long").alias("batch")), folder)
        return self.spark.read.schema(self.schema).parquet(folder).select(*self.names)

    def write_each(self, rows: DataFrame, batches: range) -> Iterator[DataFrame]:
        """Store several batches, which the ``batch`` column of ``rows`` tells apart, and yield the stored rows of one after another.

        The rows are read and written once, to a folder per batch. A batch counts
        from the moment its turn comes, so a stop leaves the later ones out.
        """
        split = f"{self.path}/split-{uuid.uuid4().hex}"
        columns = [*self.names, F.col("batch").cast("long").alias("batch"), F.col("batch").alias("part")]
        # A task keeps a file per batch open, so that it needn't sort its rows by batch.
        setting, conf = "spark.sql.maxConcurrentOutputFileWriters", self.spark.conf
        before = conf.get(setting)
        conf.set(setting, str(len(batches)))
        try:
            rows.select(*columns).write.option("compression", "zstd").partitionBy("part").parquet(split)
        finally:
            conf.set(setting, before)
        left, fs = _fs(self.spark, split)
        try:
            for batch in batches:
                folder = self._new_folder(batch)
                source, target = (_fs(self.spark, f)[0] for f in (f"{split}/part={batch}", folder))
                # A batch without rows has no folder yet.
                if not (fs.rename(source, target) if fs.exists(source) else fs.mkdirs(target)):
                    raise OSError(f"cannot move {source} to {target}")
                fs.create(_fs(self.spark, f"{folder}/{_MARKER}")[0], True).close()
                yield self.spark.read.schema(self.schema).parquet(folder).select(*self.names)
        finally:
            fs.delete(left, True)
