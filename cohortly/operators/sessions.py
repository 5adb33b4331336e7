"""Sessionization of cleaned events, and per-session summaries.

Rule: per user, order events by time (nulls last), event_id (nulls last) and
name. An event starts a session when it is the user's first, when its
predecessor has no time, or when both are timed and the predecessor's minute
is more than ``gap_minutes`` minute boundaries before its own. The session
number counts starts up to the event; ``session_id`` is ``<user>_s<n>``.

Scale: a naive ``Window.partitionBy("user_id")`` sorts each user's whole history
in one task, and one always-on client can hold a large share of all events.
Instead each user's timeline is cut into slots ``gap_minutes + 1`` minutes wide.
Two timed events in one slot are at most ``gap_minutes`` boundaries apart, so a
session can only start at the first event of a slot: every timed event of a
slot shares one session. Each slot is reduced to a one-row summary (first and
last minute); a per-user window over those summaries finds which slots start
a session and the running session count. A user's summary count is bounded by
the number of slots their activity spans, not by how many events they send, so
the per-user step stays small for any user. Raw events move through one
shuffle, keyed by (user, slot), which also serves the deduplication; the
summaries are aggregated map-side from the unshuffled rows (deduplication
changes no slot's first or last minute), so only partial summaries cross the
network for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS, minute_index, normalise_label

# Slot number for events without a time: after every timed slot of the user.
_UNTIMED_SLOT = 2**62


def _with_slot(df: DataFrame, gap_minutes: int) -> DataFrame:
    ts = F.col("event_timestamp")
    minute = minute_index(ts)
    return df.withColumn("_minute", minute).withColumn(
        "_slot",
        F.when(ts.isNull(), F.lit(_UNTIMED_SLOT)).otherwise(F.floor(minute / F.lit(gap_minutes + 1))).cast("long"),
    )


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Label every cleaned event with ``session_id``; one output row per input row."""
    rows = _with_slot(events.select("event_id", "user_id", "event_name", "event_timestamp"), gap_minutes)
    return _label(rows.repartition("user_id", "_slot"), gap_minutes, rows)


def clean_and_sessionize(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``sessionize(clean_events(raw))`` with a single shuffle of the raw rows.

    The deduplication key (user, raw name, time) determines the slot, so
    partitioning raw rows by (user, slot) serves both the deduplication and
    the sessionization.
    """
    kept = _with_slot(raw.where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull()), gap_minutes)
    slotted = kept.repartition("user_id", "_slot")
    deduped = slotted.groupBy("user_id", "_slot", "_minute", "event_name", "event_timestamp").agg(
        F.min("event_id").alias("event_id")
    )
    cleaned = deduped.select(
        "event_id",
        "user_id",
        normalise_label("event_name").alias("event_name"),
        "event_timestamp",
        "_minute",
        "_slot",
    )
    return _label(cleaned, gap_minutes, kept)


def _label(slotted: DataFrame, gap_minutes: int, slots: DataFrame) -> DataFrame:
    """Number the sessions of ``slotted`` (partitioned by user and slot).

    ``slots`` holds the same (user, slot, minute) values before the shuffle; it is
    aggregated on its own so the summaries combine map-side.
    """
    untimed = F.col("_slot") == F.lit(_UNTIMED_SLOT)
    summary = slots.groupBy("user_id", "_slot").agg(
        F.min("_minute").alias("_first_minute"),
        F.max("_minute").alias("_last_minute"),
    )
    by_user = Window.partitionBy("user_id").orderBy("_slot")
    summary = summary.withColumn("_prev_last", F.lag("_last_minute").over(by_user)).withColumn(
        "_first_slot", F.row_number().over(by_user) == 1
    )
    head_start = (
        F.when(F.col("_first_slot"), 1)
        # Untimed events follow the user's last timed event: the first joins its session.
        .when(untimed, 0)
        .when(F.col("_first_minute") - F.col("_prev_last") > F.lit(gap_minutes), 1)
        .otherwise(0)
    )
    # Every untimed event after the first starts a session of its own; the untimed
    # slot is the user's last, so those starts precede no other slot and are
    # counted by the position below instead.
    starts = head_start
    cumulative = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = (
        summary.withColumn("_head", head_start)
        .withColumn("_starts", starts)
        .withColumn("_before", F.sum("_starts").over(cumulative) - F.col("_starts"))
        .select("user_id", "_slot", "_head", "_before")
    )
    # Position among the user's untimed events (event_id nulls last, then name);
    # timed rows of a slot all carry the slot's session, whatever their order.
    in_slot = Window.partitionBy("user_id", "_slot").orderBy(
        F.col("event_id").asc_nulls_last(), F.col("event_name").asc_nulls_last()
    )
    labelled = slotted.join(summary, ["user_id", "_slot"], "inner")
    position = F.when(untimed, F.row_number().over(in_slot) - 1).otherwise(0)
    number = F.col("_before") + F.col("_head") + position
    return labelled.select(
        "event_id",
        "user_id",
        "event_name",
        "event_timestamp",
        F.concat(F.col("user_id"), F.lit("_s"), number.cast("string")).alias("session_id"),
    )


def session_summary(sessions: DataFrame, goal: str = "checkout_complete") -> DataFrame:
    """One row per (user_id, session_id): first and last time, event count, distinct funnel
    steps present, and whether the goal event is present."""
    is_step = F.col("event_name").isin(*FUNNEL_STEPS)
    return sessions.groupBy("user_id", "session_id").agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(is_step, F.col("event_name"))).cast("int").alias("distinct_steps"),
        F.max(F.when(F.col("event_name") == goal, 1).otherwise(0)).cast("int").alias("completed"),
    )
