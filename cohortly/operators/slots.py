"""Sessions from a summary of the events, so that a growing history can be labelled anew without moving its events.

All timed events of a user's slot (31 minutes by default, see ``sessions``)
share a session. One row per user and slot, with the first and last time and the
funnel steps seen, therefore decides every session. Events without a time keep a
row each, since each of them can be a session of its own. Summaries of any parts
of the events merge into the summary of them all, whatever their order and
however often a part is repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS, minute_index, normalise_label
from cohortly.operators.sessions import _UNTIMED_SLOT

PLACE = ["user_id", "slot", "untimed"]


def placed(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``events`` with the place of their session: ``slot``, and in ``untimed`` the raw name of those without a time."""
    at = F.col("event_timestamp")
    slot = F.floor(minute_index(at) / F.lit(gap_minutes + 1)).cast("long")
    untimed = F.when(at.isNull(), F.col("raw_event_name")).otherwise("")
    return events.withColumn("slot", F.coalesce(slot, F.lit(_UNTIMED_SLOT))).withColumn("untimed", untimed)


def summarise(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The summary of ``events(user_id, raw_event_name, event_timestamp, event_id)``."""
    at, name = F.col("event_timestamp"), normalise_label("raw_event_name")
    step = reduce(lambda rest, s: rest.when(name == s[1], 1 << s[0]), enumerate(FUNNEL_STEPS), F.when(F.lit(False), 0)).otherwise(0)
    rows = placed(events, gap_minutes).select(
        *PLACE, at.alias("first_at"), at.alias("last_at"), F.when(at.isNull(), F.col("event_id")).alias("event_id"), step.alias("steps")
    )
    return merge_summaries(rows)


def merge_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PLACE).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.min("event_id").alias("event_id"), F.bit_or("steps").alias("steps")
    )


def sessionize(summary: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``summary`` with the ``session`` number of each row, by the rule of ``sessions.sessionize``."""
    by_user = Window.partitionBy("user_id").orderBy("slot", F.asc_nulls_last("event_id"), normalise_label("untimed"))
    untimed = F.col("slot") == _UNTIMED_SLOT
    gap = minute_index("first_at") - minute_index(F.lag("last_at").over(by_user))
    starts = (
        F.when(F.lag("slot").over(by_user).isNull(), 1)
        # The first untimed event joins the last timed session.
        .when(untimed, (F.lag("slot").over(by_user) == _UNTIMED_SLOT).cast("int"))
        .otherwise((gap > gap_minutes).cast("int"))
    )
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summary.withColumn("_starts", starts).withColumn("session", F.sum("_starts").over(so_far)).drop("_starts")


def _session_id() -> F.Column:
    return F.concat("user_id", F.lit("_s"), F.col("session").cast("string")).alias("session_id")


def outline(sessions: DataFrame) -> DataFrame:
    """A few events that stand for those of each row: one per funnel step, and the last, without a name."""
    seen = [F.when(F.col("steps").bitwiseAND(1 << i) != 0, F.struct(F.lit(s).alias("event_name"), F.col("first_at").alias("event_timestamp"))) for i, s in enumerate(FUNNEL_STEPS)]
    first, last = (F.struct(F.lit(None).cast("string").alias("event_name"), F.col(c).alias("event_timestamp")) for c in ("first_at", "last_at"))
    events = F.array_distinct(F.array_compact(F.array(*seen, first, last)))
    return sessions.select("user_id", _session_id(), F.inline(events))


def label_events(events: DataFrame, sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Deduplicated and cleaned ``events`` with their session ids, in one shuffle of the events.

    The place of an event follows from what it is deduplicated on.
    """
    by_place = placed(events, gap_minutes).repartition(*PLACE)
    kept = by_place.groupBy(*PLACE, "raw_event_name", "event_timestamp").agg(F.min("event_id").alias("event_id"))
    return kept.join(sessions.select(*PLACE, "session"), PLACE).select(
        "event_id", "user_id", normalise_label("raw_event_name").alias("event_name"), "event_timestamp", _session_id()
    )
