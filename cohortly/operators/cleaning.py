"""Cleaning of the four raw tables, and the quarantine of the rows cleaning drops.

Each ``clean_*`` keeps the raw values it filters and deduplicates on, and only
then normalises, so that two raw values that look alike after trimming or
case folding are still different records. Each ``rejected_*`` returns exactly
the raw rows its cleaner does not pass through, with a reason, so that clean
and rejected row counts add up to the raw count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import normalise_label, trim_spaces

ACCEPTED_VARIANTS = ("control", "treatment")
EVENT_DEDUP_KEYS = ("user_id", "event_name", "event_timestamp")


def clean_users(raw: DataFrame) -> DataFrame:
    """Drop rows without a user id; upper-case country and lower-case plan (untrimmed);
    trim Unicode spaces from email and lower-case it. Repeated rows are kept."""
    return raw.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("signup_date").cast("date").alias("signup_date"),
        F.upper("country").alias("country"),
        F.lower("plan_type").alias("plan_type"),
        normalise_label("email").alias("email"),
    )


def rejected_users(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("user_id").isNull()).withColumn("reason", F.lit("null_user"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Deduplicate events on their raw (user_id, event_name, event_timestamp).

    Of each group the row with the smallest event_id survives (``min`` skips
    nulls, so a null id ranks last). This is an aggregate, not a window: Spark
    combines map-side before the shuffle, and a group with many copies costs no
    more than one row per task. The name is normalised after deduplication.
    """
    kept = raw.where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull())
    survivors = kept.groupBy(*EVENT_DEDUP_KEYS).agg(F.min("event_id").alias("event_id"))
    return survivors.select(
        "event_id",
        "user_id",
        normalise_label("event_name").alias("event_name"),
        F.col("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"),
    )


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw events that ``clean_events`` does not pass through: null user, null name, or a
    row that lost the deduplication to the survivor of its group."""
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("event_name").isNull(), "null_name")
    )
    dropped = raw.withColumn("reason", reason)
    nulls = dropped.where(F.col("reason").isNotNull())
    candidates = dropped.where(F.col("reason").isNull()).drop("reason")
    order = Window.partitionBy(*EVENT_DEDUP_KEYS).orderBy(
        F.col("event_id").asc_nulls_last(), F.col("received_at").asc_nulls_last()
    )
    duplicates = (
        candidates.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") > 1)
        .drop("_rank")
        .withColumn("reason", F.lit("duplicate"))
    )
    return nulls.unionByName(duplicates)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Drop rows without a transaction id; amount as decimal(10,2) (half away from zero on
    the shortest decimal text of the double); status trimmed of Unicode spaces and lower-cased."""
    return raw.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "user_id",
        F.col("transaction_timestamp").cast("timestamp_ntz").alias("transaction_timestamp"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        normalise_label("status").alias("status"),
    )


def rejected_transactions(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("transaction_id").isNull()).withColumn(
        "reason", F.lit("null_transaction_id")
    )


def clean_assignments(raw: DataFrame, variants: tuple[str, ...] = ACCEPTED_VARIANTS) -> DataFrame:
    """Keep enrolments with a user and a raw variant that is exactly one of ``variants``."""
    return raw.where(F.col("user_id").isNotNull() & F.col("variant").isin(*variants)).select(
        "user_id",
        "experiment_name",
        F.lower(trim_spaces("variant")).alias("variant"),
        F.col("assigned_at").cast("timestamp_ntz").alias("assigned_at"),
    )


def rejected_assignments(
    raw: DataFrame, variants: tuple[str, ...] = ACCEPTED_VARIANTS
) -> DataFrame:
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("variant").isNull() | ~F.col("variant").isin(*variants), "bad_variant")
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
