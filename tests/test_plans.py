"""Physical plans: built-in expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

import inspect
import os

import pytest

from cohortly.plans import jobs
from cohortly.sources.schemas import EVENT_LOG
from cohortly.streaming.jobs import first_deliveries
from tests.conftest import data_root

LAZY_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    # These store their result first; their plans are a scan of the stored table.
    and name
    not in {
        "funnel_conversion",
        "retention_cohorts",
        "user_ltv",
        "cohort_ltv",
        "experiment_results",
        "quality_report",
        "rejected_users",
        "rejected_events",
        "rejected_transactions",
        "rejected_assignments",
        "purchase_propensity",
        "reconcile_checkouts",
    }
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian_product(spark, name):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(getattr(jobs, name)(spark, data_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plan contains {forbidden}"


def test_funnel_scan_reads_only_needed_columns(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(jobs.session_step_flags(spark, data_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "received_at" not in scan
    assert "event_name" in scan


def test_sessionization_shuffles_raw_events_once(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(jobs.sessionize_events(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Raw event rows cross one exchange, keyed by (user, slot); the slot summaries
    # are combined map-side before theirs, so only partial summaries move.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "partial_min(_minute" in plan and "partial_max(_minute" in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_deduplication_by_event_id_shuffles_each_value_once(spark):
    plan = plan_text(first_deliveries(spark.createDataFrame([], EVENT_LOG)))
    shuffled = plan.split("partial_min(")[1].splitlines()[0]
    for column in ("user_id", "event_name", "event_timestamp", "received_at"):
        assert shuffled.count(f" {column}, {column}#") == 1


def test_settings_keep_the_session_values(spark):
    from cohortly.plans.settings import SETTINGS, apply_settings, shuffle_partitions_for

    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "64m")
    applied = {}
    try:
        applied = apply_settings(spark)
        assert spark.conf.get(key) == "64m"
        assert key not in applied
        for k, v in applied.items():
            assert SETTINGS[k] == v and spark.conf.get(k) == v
        assert apply_settings(spark) == {}
    finally:
        for k in [*applied, key]:
            spark.conf.unset(k)
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_daily_active_users_reads_events_once(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(jobs.daily_active_users(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
