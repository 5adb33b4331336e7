"""Structured Streaming jobs over the event and payment streams.

Every job reads its source folder as a file stream (``files_per_trigger`` at a time,
in arrival order) and processes each micro-batch with ``foreachBatch`` into
stored state, with a streaming checkpoint so a restart resumes after the last
committed batch. No watermark drops late rows: each batch's effect is an
idempotent merge into state keyed by user, event id or batch id, so a late row
updates whatever it belongs to (a session, a week, an hour window) and a
replayed batch changes nothing.

* Sessions, funnel counts, retention and A/B results keep a ``SessionStore``
  plus tables derived from the sessions of each batch's users (session flags,
  weekly activity, per-user completions) and aggregate those small tables on read.
* LTV and hourly counts write each batch's partial aggregates under its batch
  id (rewriting a batch id replaces it) and merge them on read.
* Abandoned checkouts keep each client's checkouts per half hour in Spark's
  state store; a batch writes the current list of the half hours it touches.
* Event-id deduplication stores each batch's best row per id and picks the best of all on read.
* Routing uses two exactly-once file sinks.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortly.functions.expressions import FUNNEL_STEPS, hour_start, normalise_label, ntz_micros, week_start
from cohortly.operators.cleaning import clean_assignments, clean_transactions, clean_users
from cohortly.operators.cohorts import retention_cohorts, signup_cohorts
from cohortly.operators.experiments import experiment_results, user_completions
from cohortly.operators.funnel import _flag_aggregates, _unpivot_totals, step_columns
from cohortly.operators.ltv import completed_totals, finish_user_ltv
from cohortly.plans.incremental import STORE, SessionStore
from cohortly.sources.schemas import EVENT_LOG, PAYMENTS
from cohortly.sources.state import BatchLog, latest_per

LATE_AFTER_MICROS = 3_600_000_000


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet file stream in arrival order, under a declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def run_to_end(stream: DataFrame, on_batch, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- sessions and derived tables

FLAGS = StructType(
    [StructField("user_id", StringType()), StructField("session_id", StringType())]
    + [StructField(c, IntegerType()) for c in step_columns(FUNNEL_STEPS)]
)
ACTIVITY = StructType([StructField("user_id", StringType()), StructField("activity_week", DateType())])
COMPLETIONS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("total_sessions", LongType()),
        StructField("completed_sessions", LongType()),
    ]
)


def session_flags(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id", "session_id").agg(*_flag_aggregates(FUNNEL_STEPS))


def active_weeks(sessions: DataFrame) -> DataFrame:
    return sessions.select("user_id", week_start("event_timestamp").alias("activity_week")).distinct()


def weeks_of_all_batches(rows: DataFrame) -> DataFrame:
    """Each user's active weeks. No later batch takes one back, so those of all batches count."""
    return rows.groupBy(*ACTIVITY.names).agg(F.min("batch").alias("batch"))


def _sessions_job(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    files_per_trigger: int,
    schema: StructType | None = None,
    derive=None,
    with_sessions: bool = True,
    merge=latest_per("user_id"),
) -> tuple[SessionStore, BatchLog | None]:
    """Run the session store over the stream; ``derive`` makes a further stored table from each batch's sessions."""
    state_root = os.path.join(state_root, STORE)
    store = SessionStore(spark, os.path.join(state_root, "state"))
    derived = BatchLog(spark, os.path.join(state_root, "derived"), schema, merge) if derive else None

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sessions = store.merge(batch, batch_id, with_sessions)
        if derived:
            derived.write(derive(sessions), batch_id)

    run_to_end(file_stream(spark, source_dir, EVENT_LOG, files_per_trigger), on_batch, os.path.join(state_root, "checkpoint"))
    return store, derived


def stream_clean_events(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Cleaned events kept up to date from the event stream (dedup on raw user, name, time)."""
    return _sessions_job(spark, source_dir, state_root, files_per_trigger, with_sessions=False)[0].cleaned_events()


def stream_sessionize_events(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Sessionized events kept up to date; late rows re-sessionize their user."""
    return _sessions_job(spark, source_dir, state_root, files_per_trigger)[0].sessionized_events()


def stream_funnel_conversion(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Funnel counts from per-session flags that each batch refreshes for the users it touches."""
    _, flags = _sessions_job(spark, source_dir, state_root, files_per_trigger, FLAGS, session_flags)
    totals = flags.read().agg(*[F.sum(c).alias(c) for c in step_columns(FUNNEL_STEPS)])
    return _unpivot_totals(totals, FUNNEL_STEPS, "sessions_reached", [])


def stream_retention_cohorts(spark: SparkSession, source_dir: str, users: DataFrame, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Weekly retention from a stored (user, week) activity table refreshed per batch."""
    _, activity = _sessions_job(spark, source_dir, state_root, files_per_trigger, ACTIVITY, active_weeks, merge=weeks_of_all_batches)
    return retention_cohorts(signup_cohorts(clean_users(users)), activity.read())


def stream_experiment_results(
    spark: SparkSession, source_dir: str, assignments: DataFrame, state_root: str, files_per_trigger: int = 1
) -> DataFrame:
    """A/B results from stored per-user session counts refreshed per batch."""
    _, completions = _sessions_job(spark, source_dir, state_root, files_per_trigger, COMPLETIONS, user_completions)
    return experiment_results(completions.read(), clean_assignments(assignments))


# ---------------------------------------------------------------- per-batch partial aggregates


def _write_partial(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one batch's partial aggregate under its batch id; a replay rewrites the same folder."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def stream_user_ltv(spark: SparkSession, source_dir: str, users: DataFrame, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Per-user completed totals from the payment stream, merged on read, attached to every user row."""
    partial_root = os.path.join(state_root, "partials")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partial(completed_totals(clean_transactions(batch)), partial_root, batch_id)

    run_to_end(file_stream(spark, source_dir, PAYMENTS, files_per_trigger), on_batch, os.path.join(state_root, "checkpoint"))
    partials = spark.read.parquet(partial_root)
    totals = partials.groupBy("user_id").agg(
        F.sum("ltv").cast("decimal(38,2)").alias("ltv"),
        F.sum("completed_transaction_count").cast("long").alias("completed_transaction_count"),
    )
    return finish_user_ltv(signup_cohorts(clean_users(users)), totals)


def stream_hourly_event_counts(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Rows and distinct users per (event hour, cleaned name); late rows update their hour."""
    partial_root = os.path.join(state_root, "partials")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.col("event_timestamp").isNotNull() & F.col("event_name").isNotNull())
        partial = counted.groupBy(
            hour_start("event_timestamp").alias("window_start"),
            normalise_label("event_name").alias("event_name"),
            "user_id",
        ).agg(F.count(F.lit(1)).alias("n"))
        _write_partial(partial, partial_root, batch_id)

    run_to_end(file_stream(spark, source_dir, EVENT_LOG, files_per_trigger), on_batch, os.path.join(state_root, "checkpoint"))
    partials = spark.read.parquet(partial_root)
    return partials.groupBy("window_start", "event_name").agg(
        F.sum("n").cast("long").alias("events"), F.count_distinct("user_id").alias("users")
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "event_name",
        "events",
        "users",
    )


# ---------------------------------------------------------------- abandoned checkouts

HALF_HOUR_MICROS = 1_800_000_000
ABANDONED = StructType(
    [
        StructField("user_id", StringType()),
        StructField("half_hour", LongType()),
        StructField("started", ArrayType(TimestampNTZType())),
    ]
)


def checkouts_by_half_hour(events: DataFrame) -> DataFrame:
    """Per user and half hour: the distinct times of checkouts started in it, and of those completed in it or the next one."""
    name, at = normalise_label("event_name"), F.col("event_timestamp")
    slot = F.floor(ntz_micros(at) / F.lit(HALF_HOUR_MICROS))
    checkouts = events.where(F.col("user_id").isNotNull() & at.isNotNull() & name.isin("checkout_start", "checkout_complete"))
    started = F.when(name == "checkout_start", at)
    # A completion can close checkouts of its own half hour and of the one before.
    slots = F.when(started.isNotNull(), F.array(slot)).otherwise(F.array(slot, slot - 1))
    placed = checkouts.select("user_id", started.alias("started"), F.when(started.isNull(), at).alias("completed"), F.explode(slots).alias("half_hour"))
    return placed.groupBy("user_id", "half_hour").agg(F.collect_set("started").alias("started"), F.collect_set("completed").alias("completed"))


def not_completed(started: str, completed: str) -> F.Column:
    """The started times that no completed one follows within 30 minutes, both ends included."""
    later = F.expr("INTERVAL 30 MINUTES")
    return F.filter(started, lambda s: ~F.exists(completed, lambda c: (c >= s) & (c <= s + later)))


def stream_abandoned_checkouts(
    spark: SparkSession, source_dir: str, users: DataFrame, state_root: str, due_by: datetime | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Checkouts started but not completed within 30 minutes, with the user's smallest e-mail address.

    A completion that arrives late withdraws its checkouts from the list: every
    batch writes the half hours it touches anew, and the last list of each counts.
    Spark's state store holds the checkouts seen, so a batch reads no earlier events;
    a user's half hour is the largest unit of work, however busy the user. With
    ``due_by``, checkouts whose 30 minutes weren't over by then aren't listed yet.
    """
    log = BatchLog(spark, os.path.join(state_root, "abandoned"), ABANDONED, latest_per("user_id", "half_hour"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.withColumn("started", not_completed("started", "completed")), batch_id)

    checkouts = checkouts_by_half_hour(file_stream(spark, source_dir, EVENT_LOG, files_per_trigger))
    run_to_end(checkouts, on_batch, os.path.join(state_root, "checkpoint"), mode="update")
    listed = log.read().select("user_id", F.explode("started").alias("started_at"))
    if due_by is not None:
        listed = listed.where(F.col("started_at") + F.expr("INTERVAL 30 MINUTES") < F.lit(due_by).cast("timestamp_ntz"))
    addresses = clean_users(users).groupBy("user_id").agg(F.min("email").alias("email"))
    return listed.join(addresses, "user_id", "left")


# ---------------------------------------------------------------- deduplication and routing

DEDUP = StructType([*EVENT_LOG.fields])


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event id: that with the smallest received_at, then user_id, event_name and event_timestamp, nulls last.

    The columns that decide are themselves the row that is kept, so each value is shuffled once.
    """
    order = ["received_at", "user_id", "event_name", "event_timestamp"]
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    others = [c for c in rows.columns if c not in ("event_id", *order)]
    best = rows.groupBy("event_id").agg(F.min(F.struct(*parts, *others)).alias("k"))
    return best.select("event_id", *[F.col(f"k.{c}") for c in rows.columns if c != "event_id"])


def stream_dedup_event_ids(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """One row per event id: its earliest-received delivery, remembered across batches and restarts."""
    log = BatchLog(spark, os.path.join(state_root, "state"), EVENT_LOG, first_deliveries)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(first_deliveries(batch.where(F.col("event_id").isNotNull())), batch_id)

    run_to_end(file_stream(spark, source_dir, EVENT_LOG, files_per_trigger), on_batch, os.path.join(state_root, "checkpoint"))
    return log.read()


def route_of() -> F.Column:
    delay = ntz_micros("received_at") - ntz_micros("event_timestamp")
    return (
        F.when(F.col("event_timestamp").isNull(), "no_time")
        .when(delay > F.lit(LATE_AFTER_MICROS), "late")
        .otherwise("on_time")
    )


def stream_route_late_events(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Route each row to the event sink (on time) or the quarantine sink (late or untimed).

    Each sink is a streaming file sink with its own checkpoint, which commits
    every file exactly once; the result is both sinks read back.
    """
    routed = file_stream(spark, source_dir, EVENT_LOG, files_per_trigger).withColumn("route", route_of())
    sinks = {
        "events": routed.where(F.col("route") == "on_time"),
        "quarantine": routed.where(F.col("route") != "on_time"),
    }
    for name, rows in sinks.items():
        query = (
            rows.writeStream.format("parquet")
            .option("path", os.path.join(state_root, name))
            .option("checkpointLocation", os.path.join(state_root, f"checkpoint_{name}"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    schema = StructType([*EVENT_LOG.fields, StructField("route", StringType())])
    return spark.read.schema(schema).parquet(os.path.join(state_root, "events")).unionByName(
        spark.read.schema(schema).parquet(os.path.join(state_root, "quarantine"))
    )

