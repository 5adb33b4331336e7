"""Runnable jobs: each takes a SparkSession and the folder of raw tables and returns a DataFrame.

Jobs that publish a mart or a quarantine table write it whole to the
session's warehouse folder, replacing the earlier version, and return the
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortly.operators import (
    activity,
    approx,
    cleaning,
    cohorts,
    cube,
    experiments,
    funnel,
    ltv,
    propensity,
    quality,
    reconciliation,
    reports,
)
from cohortly.plans.tables import Tables
from cohortly.sources.raw import row_counts
from cohortly.sources.schemas import RAW_TABLES
from cohortly.sources.sinks import Warehouse

# ---------------------------------------------------------------- cleaning


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).users


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).events


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).transactions


def clean_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).assignments


def _quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Warehouse(spark).store(df, name, namespace="quarantine")


def rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).raw("app_users")
    return _quarantine(spark, cleaning.rejected_users(raw), "rejected_users")


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).raw("event_log")
    return _quarantine(spark, cleaning.rejected_events(raw), "rejected_events")


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).raw("payments")
    return _quarantine(spark, cleaning.rejected_transactions(raw), "rejected_transactions")


def rejected_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).raw("experiment_assignments")
    return _quarantine(spark, cleaning.rejected_assignments(raw), "rejected_assignments")


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return row_counts({name: t.raw(name) for name in RAW_TABLES})


# ---------------------------------------------------------------- sessions and marts


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).sessions


def session_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_step_flags(Tables(spark, data_dir).sessions)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).session_summary


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).store(Tables(spark, data_dir).funnel, "funnel_conversion")


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).cohorts


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(Tables(spark, data_dir).cohorts)


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).activity


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).store(Tables(spark, data_dir).retention, "retention_cohorts")


def user_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).store(Tables(spark, data_dir).user_ltv, "user_ltv")


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).store(Tables(spark, data_dir).cohort_ltv, "cohort_ltv")


def user_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).completions


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).store(Tables(spark, data_dir).experiment_results, "experiment_results")


def experiment_results_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).experiment_results_by_experiment


# ---------------------------------------------------------------- reports


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_summary(Tables(spark, data_dir).funnel)


def experiment_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.experiment_uplift(Tables(spark, data_dir).experiment_results)


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_report(Tables(spark, data_dir).funnel)


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_curves(Tables(spark, data_dir).retention)


def ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ltv_report(Tables(spark, data_dir).cohort_ltv)


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.experiment_report(Tables(spark, data_dir).experiment_results)


# ---------------------------------------------------------------- checks


def check_duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Tables(spark, data_dir).events, "event_id")


def check_duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Tables(spark, data_dir).users, "user_id")


def check_duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Tables(spark, data_dir).transactions, "transaction_id")


def check_duplicate_assigned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Tables(spark, data_dir).assignments, "user_id")


def check_null_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(Tables(spark, data_dir).raw("event_log"), "event_id", "user_id")


def check_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(Tables(spark, data_dir).events, "event_name", quality.FUNNEL_STEPS)


def check_transaction_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(
        Tables(spark, data_dir).transactions, "status", quality.TRANSACTION_STATUSES
    )


def check_assignment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(Tables(spark, data_dir).assignments, "variant", quality.VARIANTS)


def check_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.check_relationship(t.events, "user_id", t.users, "user_id")


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_negative(Tables(spark, data_dir).transactions)


def check_funnel_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_funnel_monotonic(Tables(spark, data_dir).funnel)


def check_treatment_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_treatment_wins(Tables(spark, data_dir).experiment_results)


def quality_relations(t: Tables, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "users": t.users,
        "events": t.events,
        "transactions": t.transactions,
        "assignments": t.assignments,
        "funnel": marts["funnel_conversion"],
        "retention": marts["retention_cohorts"],
        "user_ltv": marts["user_ltv"],
        "cohort_ltv": marts["cohort_ltv"],
        "experiment_results": marts["experiment_results"],
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the marts, then run every declared check over them and the cleaned tables."""
    t = Tables(spark, data_dir, store_sessions=True)
    report = quality.quality_report(quality_relations(t, t.store_marts()))
    return Warehouse(spark).store(report, "quality_report")


# ---------------------------------------------------------------- breakdowns and analyses


def funnel_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return funnel.funnel_by_group(t.sessions, t.users, "plan_type").select(
        "plan_type", "funnel_step", "step_order", "sessions_reached"
    )


def funnel_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arms = experiments.experiment_assignments_of(t.assignments)
    return funnel.funnel_by_group(t.sessions, arms, "variant").select(
        "variant", "funnel_step", "step_order", "sessions_reached"
    )


def retention_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arms = experiments.experiment_assignments_of(t.assignments)
    return cohorts.retention_by_group(t.cohorts, t.activity, arms, "variant")


def ltv_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ltv.ltv_by_country(t.users, t.user_ltv).select("country", "users", "total_ltv", "avg_ltv_per_user")


def ltv_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arms = experiments.experiment_assignments_of(t.assignments)
    return ltv.ltv_by_group(arms, t.user_ltv, "variant").select(
        "variant", "users", "paying_users", "total_ltv", "avg_ltv"
    )


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_significance(Tables(spark, data_dir).experiment_results_by_experiment)


def experiment_sample_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_sample_ratio(Tables(spark, data_dir).assignments)


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.assignment_conflicts(Tables(spark, data_dir).raw("experiment_assignments"))


def experiment_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.experiment_daily_cumulative(t.session_summary, t.assignments).select(
        "experiment_name", "variant", "day", "users", "sessions", "completed_sessions", "completion_rate_pct"
    )


def bootstrap_uplift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.bootstrap_uplift_interval(t.completions, t.assignments)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    # Each step reads the sessions again; storing them once avoids recomputing them.
    return funnel.ordered_funnel(Tables(spark, data_dir, store_sessions=True).sessions)


def step_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.step_transition_times(Tables(spark, data_dir).sessions)


def session_funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_funnel_paths(Tables(spark, data_dir).sessions)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(Tables(spark, data_dir).events)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_arrival_report(Tables(spark, data_dir).raw("event_log"))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ltv.time_to_first_purchase(t.users, t.transactions)


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.weekly_revenue(Tables(spark, data_dir).transactions).select(
        "week_start", "status", "transactions", "amount_total", "negative_amounts", "users"
    )


def cohort_revenue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ltv.cohort_revenue_curves(t.users, t.transactions)


def ltv_curves_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arms = experiments.experiment_assignments_of(t.assignments)
    return ltv.ltv_curves_by_variant(t.users, t.transactions, arms)


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.user_activity_profile(t.users, t.session_summary, t.transactions, t.assignments)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.user_segments(t.users, t.sessions, t.transactions)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    features = propensity.propensity_features(t.users, t.events, t.transactions)
    return propensity.purchase_propensity(Warehouse(spark).store(features, "propensity_features", namespace="staging"))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_growth_accounting(Tables(spark, data_dir).activity)


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arms = experiments.experiment_assignments_of(t.assignments)
    return cube.metrics_cube(t.users, arms, t.completions, ltv.completed_totals(t.transactions))


def experiment_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.experiment_revenue_effect(t.assignments, t.transactions)


def adjusted_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.adjusted_revenue_effect(t.assignments, t.transactions, t.events)


def experiment_anytime_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.experiment_anytime_test(t.assignments, t.events)


def first_payment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ltv.first_payment_curve(t.users, t.transactions)


def funnel_step_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_step_value(Tables(spark, data_dir).sessions)


def unusual_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unusual_event_days(Tables(spark, data_dir).events)


def reconcile_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the outcome of every purchase, and those that do not match as ``checkout_exceptions``."""
    t = Tables(spark, data_dir)
    warehouse = Warehouse(spark)
    purchases = warehouse.store(reconciliation.reconcile_checkouts(t.events, t.transactions), "reconcile_checkouts")
    warehouse.store(purchases.where("outcome != 'matched'"), "checkout_exceptions")
    return purchases


# ---------------------------------------------------------------- approximate variants


def approx_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.approx_retention_cohorts(t.cohorts, t.activity)


def approx_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_funnel_conversion(Tables(spark, data_dir).sessions)


def approx_experiment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.approx_experiment_users(t.completions, t.assignments)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(Tables(spark, data_dir).events)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(Tables(spark, data_dir).session_summary)


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_ltv_quantiles(Tables(spark, data_dir).user_ltv)
