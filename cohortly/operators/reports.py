"""Dashboard queries over the marts: headline rows and ordered display tables.

All arithmetic stays in the plan; the headline figures round to one decimal
with ties to even, as a dashboard's Python ``round`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.functions.expressions import percent, round_half_even


def _pick(column: str, key: str, value: str) -> F.Column:
    return F.max(F.when(F.col(key) == value, F.col(column)))


def funnel_summary(funnel: DataFrame) -> DataFrame:
    """One row: page-view sessions, completing sessions and overall conversion in percent."""
    row = funnel.agg(
        _pick("sessions_reached", "funnel_step", "page_view").alias("page_views"),
        _pick("sessions_reached", "funnel_step", "checkout_complete").alias("completions"),
    )
    return row.select(
        F.col("page_views").cast("long").alias("page_views"),
        F.col("completions").cast("long").alias("completions"),
        round_half_even(percent(F.col("completions"), F.col("page_views")), 1).alias("overall_conversion"),
    )


def experiment_uplift(results: DataFrame) -> DataFrame:
    """One row: both arms' completion rates, the difference in points and the relative uplift."""
    row = results.agg(
        _pick("session_completion_rate_pct", "variant", "treatment").alias("treatment_rate"),
        _pick("session_completion_rate_pct", "variant", "control").alias("control_rate"),
    )
    difference = F.col("treatment_rate") - F.col("control_rate")
    return row.select(
        "treatment_rate",
        "control_rate",
        round_half_even(difference, 1).alias("uplift_points"),
        round_half_even(percent(difference, F.col("control_rate")), 1).alias("relative_uplift_pct"),
    )


def funnel_report(funnel: DataFrame) -> DataFrame:
    return funnel.select("funnel_step", "step_order", "sessions_reached").orderBy("step_order")


def retention_curves(retention: DataFrame) -> DataFrame:
    return retention.select(
        F.date_format("cohort_week", "yyyy-MM-dd").alias("cohort_week"),
        "weeks_since_signup",
        "retention_pct",
    ).orderBy(F.col("cohort_week").asc_nulls_last(), F.col("weeks_since_signup").asc_nulls_last())


def ltv_report(cohort_ltv: DataFrame) -> DataFrame:
    return cohort_ltv.select(
        F.date_format("cohort_week", "yyyy-MM-dd").alias("cohort_week"),
        "cohort_size",
        "avg_ltv_per_user",
        "total_cohort_ltv",
    ).orderBy(F.col("cohort_week").asc_nulls_last())


def experiment_report(results: DataFrame) -> DataFrame:
    return results.select(
        "variant", "users", "total_sessions", "completed_sessions", "session_completion_rate_pct"
    ).orderBy(F.col("variant").asc_nulls_last())
