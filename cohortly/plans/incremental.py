"""Incremental maintenance of cleaned events, sessions and lifetime value.

Batches of new raw rows are merged into stored state instead of rebuilding from
all history:

* ``SessionStore`` appends each batch's events and their summary per user and
  half hour. The sessions of the users it touches are computed anew over their
  whole history, as a late row can merge or split sessions and renumber later
  ones; the summaries are enough for that, so no earlier event is moved.
* Payment totals are stored per user and month. A month whose rows changed or
  vanished is summed again and replaces its earlier totals.

Progress is a count and checksum per arrival day or payment month, so any part
of the input that gained rows since the last run is found and merged, wherever
the new rows fall. All state is in ``BatchLog`` tables, which a stop at any
point leaves whole.
"""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from cohortly.functions.expressions import normalise_label
from cohortly.operators.cohorts import signup_cohorts
from cohortly.operators.cleaning import clean_transactions, clean_users
from cohortly.operators.ltv import completed_totals, finish_user_ltv
from cohortly.operators.slots import label_events, merge_summaries, outline, sessionize, summarise
from cohortly.sources.raw import read_raw
from cohortly.sources.sinks import checkpoint_root
from cohortly.sources.state import BatchLog, latest_per

# Stores without summaries, as earlier releases wrote them, are left alone and built anew beside them.
STORE = "by_slot"
SURVIVORS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("raw_event_name", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("event_id", StringType()),
    ]
)
SUMMARY = StructType(
    [
        StructField("user_id", StringType()),
        StructField("slot", LongType()),
        StructField("untimed", StringType()),
        StructField("first_at", TimestampNTZType()),
        StructField("last_at", TimestampNTZType()),
        StructField("event_id", StringType()),
        StructField("steps", IntegerType()),
    ]
)
SESSIONS = StructType([*SUMMARY.fields, StructField("session", LongType())])
LTV_TOTALS = StructType(
    [
        StructField("part", StringType()),
        StructField("user_id", StringType()),
        StructField("ltv", DecimalType(38, 2)),
        StructField("completed_transaction_count", LongType()),
    ]
)
PARTS = StructType([StructField("part", StringType()), StructField("n", LongType()), StructField("digest", LongType())])


def first_event_ids(rows: DataFrame) -> DataFrame:
    """One row per raw user, name and time: that with the smallest event id."""
    smallest = [F.min(c).alias(c) for c in ("event_id", "batch") if c in rows.columns]
    return rows.groupBy("user_id", "raw_event_name", "event_timestamp").agg(*smallest)


def usable_events(raw: DataFrame) -> DataFrame:
    """Raw event rows that cleaning may keep: those with a user and a name."""
    kept = raw.where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull())
    return kept.withColumnRenamed("event_name", "raw_event_name")


class SessionStore:
    """Stored events and sessions, extended one batch of raw events at a time and deduplicated when read."""

    def __init__(self, spark: SparkSession, root: str):
        self.survivors = BatchLog(spark, os.path.join(root, "survivors"), SURVIVORS, first_event_ids)
        self.summaries = BatchLog(spark, os.path.join(root, "summaries"), SUMMARY, lambda rows: rows)
        self.sessions = BatchLog(spark, os.path.join(root, "numbered"), SESSIONS, latest_per("user_id"))

    def next_batch(self) -> int:
        return max(log.next_batch() for log in (self.survivors, self.summaries, self.sessions))

    def merge(self, raw_batch: DataFrame, batch: int, with_sessions: bool = True) -> DataFrame | None:
        """Add raw event rows and label the sessions of every user among them anew; returns an outline of those users' sessions."""
        stored = self.survivors.write(usable_events(raw_batch), batch)
        return self.label(stored, batch) if with_sessions else None

    def label(self, stored: DataFrame, batch: int) -> DataFrame:
        """Label the sessions of every user among a batch's stored events anew; returns an outline of them."""
        users = self.summaries.write(summarise(stored), batch).select("user_id").distinct()
        touched = self.summaries.read().join(users, "user_id", "left_semi")
        return outline(self.sessions.write(sessionize(merge_summaries(touched)), batch))

    def cleaned_events(self) -> DataFrame:
        return self.survivors.read().select(
            "event_id", "user_id", normalise_label("raw_event_name").alias("event_name"), "event_timestamp"
        )

    def sessionized_events(self) -> DataFrame:
        return label_events(self.survivors.read(merged=False), self.sessions.read())


def changed_parts(rows: DataFrame, part: str, merged: BatchLog) -> DataFrame:
    """``(part, n, digest)`` for each value of the ``part`` column whose rows differ from those merged before.

    ``n`` is 0 for a part of which no rows are left.
    """
    digest = F.sum(F.shiftright(F.xxhash64(*rows.columns), 24)).alias("digest")
    now = rows.groupBy(part).agg(F.count("*").alias("n"), digest)
    before = merged.read().withColumnsRenamed({"n": "old_n", "digest": "old_digest"})
    both = now.join(before, part, "full").fillna(0, ["n", "digest"])
    same = F.col("n").eqNullSafe(F.col("old_n")) & F.col("digest").eqNullSafe(F.col("old_digest"))
    return both.where(~same).select(part, "n", "digest")


def merge_event_batches(spark: SparkSession, raw_events: DataFrame, root: str, days_per_batch: int = 14) -> SessionStore:
    """Merge the arrival days that have new rows into the store at ``root``, in order, a few days per batch.

    A day counts as merged once its batch is stored; merging a row again changes nothing.
    """
    root = os.path.join(root, STORE)
    store = SessionStore(spark, root)
    merged = BatchLog(spark, os.path.join(root, "merged"), PARTS, latest_per("part"))
    rows = raw_events.withColumn("part", F.date_format("received_at", "yyyy-MM-dd"))
    # One row per day of arrival.
    days = changed_parts(rows, "part", merged).orderBy("part").collect()
    if days:
        first = store.next_batch()
        numbers = range(first, first + math.ceil(len(days) / days_per_batch))
        batch_of_day = spark.createDataFrame([(d["part"], first + i // days_per_batch) for i, d in enumerate(days)], "part string, batch long")
        events = usable_events(rows).join(F.broadcast(batch_of_day), "part")
        for i, stored in enumerate(store.survivors.write_each(events, numbers)):
            store.label(stored, numbers[i])
            some = days[i * days_per_batch : (i + 1) * days_per_batch]
            merged.write(spark.createDataFrame(some, PARTS), merged.next_batch())
    return store


def incremental_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge event_log into stored cleaned and sessionized events, two arrival weeks per batch."""
    root = os.path.join(checkpoint_root(spark), "incremental_event_merge", folder_key(data_dir))
    return merge_event_batches(spark, read_raw(spark, data_dir, "event_log"), root).sessionized_events()


def merge_payment_batches(spark: SparkSession, raw_payments: DataFrame, root: str) -> DataFrame:
    """Completed totals per user over all payments, of which only months with changed rows are summed again."""
    totals = BatchLog(spark, os.path.join(root, "totals"), LTV_TOTALS, latest_per("part"))
    merged = BatchLog(spark, os.path.join(root, "merged"), PARTS, latest_per("part"))
    month = F.coalesce(F.date_format("transaction_timestamp", "yyyy-MM"), F.lit("untimed"))
    payments = clean_transactions(raw_payments).withColumn("part", month)
    # One row per month.
    for part in changed_parts(payments, "part", merged).orderBy("part").collect():
        batch = completed_totals(payments.where(F.col("part") == part["part"])).withColumn("part", F.lit(part["part"]))
        # A row without a user, so that earlier totals give way even if the month has no completed payment any more.
        emptied = spark.createDataFrame([(part["part"], None, None, 0)], LTV_TOTALS)
        totals.write(batch.unionByName(emptied), totals.next_batch())
        merged.write(spark.createDataFrame([part], PARTS), merged.next_batch())
    return totals.read().where("user_id is not null").groupBy("user_id").agg(
        F.sum("ltv").cast("decimal(38,2)").alias("ltv"),
        F.sum("completed_transaction_count").cast("long").alias("completed_transaction_count"),
    )


def incremental_payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge payments month by month into stored per-user totals, then attach them to every user row."""
    root = os.path.join(checkpoint_root(spark), "incremental_payment_merge", folder_key(data_dir))
    totals = merge_payment_batches(spark, read_raw(spark, data_dir, "payments"), root)
    return finish_user_ltv(signup_cohorts(clean_users(read_raw(spark, data_dir, "app_users"))), totals)


def folder_key(path: str) -> str:
    """A short name for a source folder that does not depend on where the job is started."""
    full = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(full.encode("utf-8")).hexdigest()[:12]
