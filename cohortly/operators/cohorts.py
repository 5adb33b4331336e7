"""Sign-up cohorts and weekly retention.

Weeks are Monday-based calendar weeks of the date, with no time zone applied.
Activity is reduced to distinct (user, week) pairs before it meets the users,
so the join moves at most one row per user and week however many events a
user sends; cohort sizes are one row per week and small enough to broadcast
(a week key per row: at most a few hundred rows for years of data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.functions.expressions import percent, round_half_up, week_start


def signup_cohorts(users: DataFrame) -> DataFrame:
    """``(user_id, cohort_week)`` per cleaned user row; null date gives a null week."""
    return users.select("user_id", week_start("signup_date").alias("cohort_week"))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Distinct users per cohort week, null week included, active or not."""
    return cohorts.groupBy("cohort_week").agg(F.count_distinct("user_id").alias("cohort_size"))


def weekly_activity(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, activity_week)``; a null time gives a null week."""
    return events.select("user_id", week_start("event_timestamp").alias("activity_week")).distinct()


def _active_pairs(cohorts: DataFrame, activity: DataFrame) -> DataFrame:
    """Cohort rows paired with the same user's activity weeks on or after the cohort week."""
    pairs = (
        cohorts.where(F.col("cohort_week").isNotNull())
        .join(activity.where(F.col("activity_week").isNotNull()), "user_id", "inner")
        .where(F.col("activity_week") >= F.col("cohort_week"))
    )
    return pairs.select(
        "user_id",
        "cohort_week",
        F.floor(F.datediff("activity_week", "cohort_week") / F.lit(7)).cast("long").alias("weeks_since_signup"),
    )


def retention_cohorts(cohorts: DataFrame, activity: DataFrame) -> DataFrame:
    """Active users per (cohort_week, weeks_since_signup), their cohort size and share.

    Sparse: a week without activity has no row. ``retention_pct`` is rounded to
    one decimal, half away from zero, and null for an empty cohort.
    """
    sizes = cohort_sizes(cohorts).where(F.col("cohort_week").isNotNull())
    active = (
        _active_pairs(cohorts, activity)
        .groupBy("cohort_week", "weeks_since_signup")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(F.broadcast(sizes), "cohort_week", "inner").select(
        "cohort_week",
        "weeks_since_signup",
        "active_users",
        "cohort_size",
        round_half_up(percent(F.col("active_users"), F.col("cohort_size")), 1).alias("retention_pct"),
    )


def retention_by_group(
    cohorts: DataFrame, activity: DataFrame, groups: DataFrame, group_col: str
) -> DataFrame:
    """Retention per group value (for example an experiment variant).

    ``groups`` maps user_id to group values; a user counts in each value held and
    unmapped users are left out. Cohort sizes are per (group, week).
    """
    membership = groups.select("user_id", group_col).distinct()
    grouped_cohorts = cohorts.join(membership, "user_id", "inner")
    sizes = (
        grouped_cohorts.where(F.col("cohort_week").isNotNull())
        .groupBy(group_col, "cohort_week")
        .agg(F.count_distinct("user_id").alias("cohort_size"))
    )
    pairs = _active_pairs(cohorts, activity).join(membership, "user_id", "inner")
    active = pairs.groupBy(group_col, "cohort_week", "weeks_since_signup").agg(
        F.count_distinct("user_id").alias("active_users")
    )
    return active.join(sizes, [group_col, "cohort_week"], "inner").select(
        group_col,
        "cohort_week",
        "weeks_since_signup",
        "active_users",
        "cohort_size",
        round_half_up(percent(F.col("active_users"), F.col("cohort_size")), 1).alias("retention_pct"),
    )
