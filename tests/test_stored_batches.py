"""Batches of incremental and streaming jobs are stored compactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortly.sources.state import write_committed


def test_random_ids_are_packed(spark, tmp_path):
    # Made-up ids: 32 hexadecimal digits hold 16 bytes.
    ids = spark.range(20_000, numPartitions=1).select(F.md5(F.col("id").cast("string")).alias("event_id"))
    write_committed(ids, str(tmp_path / "batch"))
    assert sum(f.stat().st_size for f in (tmp_path / "batch").glob("*.parquet")) < 20_000 * 24
    assert spark.read.parquet(str(tmp_path / "batch")).exceptAll(ids).isEmpty()
