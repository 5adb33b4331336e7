"""Sketch-based variants of the counting metrics, for event volumes where exact
distinct counts cost too much.

Distinct counts use HyperLogLog sketches that Spark merges map-side (fixed-size
state per group, no shuffle of the distinct values themselves); quantiles use
Spark's Greenwald-Khanna summaries through ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS, seconds_between
from cohortly.operators.cohorts import _active_pairs, cohort_sizes

# Relative standard deviation of the HyperLogLog++ estimates: 1%, so the 5%
# error bound is five standard deviations away.
RSD = 0.01
# log2 of the number of buckets of the mergeable HLL sketches (about 0.8% error).
HLL_LG_K = 14
# Quantile summaries keep a rank error of 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _day_grid(days: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last day present in ``days.activity_date``."""
    span = days.agg(F.min("activity_date").alias("_lo"), F.max("activity_date").alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("activity_date")
    )


def approx_retention_cohorts(cohorts: DataFrame, activity: DataFrame) -> DataFrame:
    sizes = cohort_sizes(cohorts).where(F.col("cohort_week").isNotNull())
    active = (
        _active_pairs(cohorts, activity)
        .groupBy("cohort_week", "weeks_since_signup")
        .agg(F.approx_count_distinct("user_id", RSD).cast("double").alias("active_users_est"))
    )
    return active.join(F.broadcast(sizes), "cohort_week", "inner").select(
        "cohort_week",
        "weeks_since_signup",
        "cohort_size",
        "active_users_est",
        F.try_divide(F.lit(100.0) * F.col("active_users_est"), F.col("cohort_size").cast("double")).alias(
            "retention_pct_est"
        ),
    )


def approx_funnel_conversion(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Distinct sessions per step estimated straight from the event rows: one aggregate,
    no per-session grouping."""
    counts = (
        sessions.where(F.col("event_name").isin(*steps))
        .groupBy("event_name")
        .agg(F.approx_count_distinct("session_id", RSD).cast("double").alias("sessions_est"))
    )
    skeleton = sessions.sparkSession.createDataFrame(
        [(s, i + 1) for i, s in enumerate(steps)], "funnel_step string, step_order int"
    )
    return skeleton.join(counts, skeleton.funnel_step == counts.event_name, "left").select(
        "funnel_step", "step_order", F.coalesce("sessions_est", F.lit(0.0)).alias("sessions_est")
    )


def approx_experiment_users(completions: DataFrame, assignments: DataFrame) -> DataFrame:
    from cohortly.functions.expressions import percent, round_half_up

    pairs = assignments.select("user_id", "variant").join(completions, "user_id", "inner")
    out = pairs.groupBy("variant").agg(
        F.approx_count_distinct("user_id", RSD).cast("double").alias("users_est"),
        F.sum("total_sessions").cast("long").alias("total_sessions"),
        F.sum("completed_sessions").cast("long").alias("completed_sessions"),
    )
    return out.withColumn(
        "session_completion_rate_pct",
        round_half_up(percent(F.col("completed_sessions"), F.col("total_sessions")), 2),
    )


def approx_daily_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily and trailing-window actives from one mergeable HLL sketch per day.

    Each day's sketch is offered to the ``window_days`` target days it covers and
    unioned there, so the window estimate never revisits the events.
    """
    timed = events.where(F.col("event_timestamp").isNotNull()).select(
        "user_id", F.col("event_timestamp").cast("date").alias("activity_date")
    )
    daily = timed.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sketch"),
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("activity_date"), F.date_add("activity_date", window_days - 1))).alias(
            "activity_date"
        ),
        "_sketch",
    )
    weekly = spread.groupBy("activity_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("wau_est")
    )
    grid = _day_grid(daily)
    return (
        grid.join(daily, "activity_date", "left")
        .join(weekly, "activity_date", "left")
        .select(
            "activity_date",
            F.coalesce(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(0.0)).alias("dau_est"),
            F.coalesce("wau_est", F.lit(0.0)).alias("wau_est"),
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        )
    )


def approx_session_duration_quantiles(
    summary: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    timed = summary.where(F.col("started_at").isNotNull()).select(
        seconds_between("started_at", "ended_at").alias("duration_seconds")
    )
    row = timed.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_seconds", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return row.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in quantiles]).alias("quantile"),
                F.coalesce(F.col("_q"), F.array(*[F.lit(None).cast("double") for _ in quantiles])).alias(
                    "duration_est"
                ),
            )
        ).alias("z"),
        "sessions",
    ).select(
        F.col("z.quantile").alias("quantile"),
        "sessions",
        F.when(F.col("sessions") > 0, F.col("z.duration_est")).cast("double").alias("duration_est"),
    )


def approx_ltv_quantiles(user_ltv_rows: DataFrame) -> DataFrame:
    return (
        user_ltv_rows.where(F.col("cohort_week").isNotNull())
        .groupBy("cohort_week")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.percentile_approx(F.col("ltv").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
        .select(
            "cohort_week",
            "users",
            F.col("_q")[0].alias("ltv_p50_est"),
            F.col("_q")[1].alias("ltv_p90_est"),
        )
    )
