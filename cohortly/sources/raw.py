"""Readers for the raw tables: Parquet files and CSV folders, always under a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortly.sources.schemas import RAW_TABLES

# CSV options that keep every value as written: padding is not trimmed, null is
# an empty unquoted field and empty text is written quoted (""), timestamps keep
# microseconds, and values may span lines inside quotes.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def raw_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``<data_dir>/<table>.parquet`` under its declared schema.

    Columns are selected by name and cast to the declared types, so a file with
    extra columns still scans only what is declared (the scan's ReadSchema).
    """
    schema = RAW_TABLES[table]
    df = spark.read.parquet(raw_path(data_dir, table))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# What a quoted empty field ("") reads as before it is turned back into empty
# text: Spark's reader would otherwise make it null, like an unquoted empty
# field. Made of characters that do not occur in text.
_EMPTY_MARK = "\u0000\uffff\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header line.

    With a schema, the header must name exactly the declared columns in order and
    every value must parse as its type, or the read fails (no row is dropped or
    nulled). Without one, types are inferred, which costs an extra pass.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("emptyValue", _EMPTY_MARK)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.option("enforceSchema", "false").schema(schema).csv(path)
        # True for every row, but it needs all columns: a read of a few columns, or a count, parses every value too.
        df = df.where(F.hash(*[F.col(c) for c in df.columns]) >= F.lit(-(2**31)))
    return df.select(
        [
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Load audit: one ``(table_name, row_count)`` row per table, every row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
