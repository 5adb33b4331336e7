"""Session settings the jobs are written for.

The jobs leave physical choices to adaptive query execution: after each
shuffle it coalesces small partitions (a small day does not run thousands of
empty tasks), splits skewed join partitions (one client holding a third of
all events does not stall one task), and turns a sort-merge join into a
broadcast join once a side's real size is known to be small. The file split
size and the advisory post-shuffle size are set together so scan tasks and
shuffle tasks carry a similar amount of data.

``apply_settings`` sets a value only where the session has none of its own,
so a cluster's configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per task for scans and after shuffles.
TASK_BYTES = "256m"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": TASK_BYTES,
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, task_bytes: int = 256 * 1024 * 1024, minimum: int = 8) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Adaptive execution only merges partitions, never splits them, so the
    starting count is sized for the largest shuffle: about one partition per
    ``task_bytes`` of input.
    """
    return max(minimum, -(-input_bytes // task_bytes))


def apply_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Set the recommended values the session does not already set; returns what was set."""
    wanted = {**SETTINGS, **(overrides or {})}
    applied = {}
    for key, value in wanted.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
