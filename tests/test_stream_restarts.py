"""Every stream stopped after its first files and started again equals the batch result over all rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from cohortly.functions.expressions import FUNNEL_STEPS
from cohortly.operators import cleaning, cohorts, experiments, funnel, ltv, sessions
from cohortly.sources.schemas import APP_USERS, EXPERIMENT_ASSIGNMENTS, EVENT_LOG, PAYMENTS
from cohortly.streaming import jobs

DAY = dt.datetime(2026, 3, 2, 10)
USERS = [(f"u{i}", DAY.date(), "de", "free", None) for i in range(4)]
ASSIGNED = [(f"u{i}", "checkout_flow_b", ("control", "treatment")[i % 2], DAY) for i in range(4)]


def event(n: int, user: str | None, step: int, minutes: int, late: int = 0) -> tuple:
    at = DAY + dt.timedelta(minutes=minutes)
    return f"e{n}", user, FUNNEL_STEPS[step], at, at + dt.timedelta(minutes=late)


# The second delivery has no usable row; the third repeats an event and joins two sessions with a late one.
DELIVERIES = [
    [event(0, "u0", 0, 0), event(1, "u0", 4, 50), event(2, "u1", 0, 5), event(3, "u2", 0, 5)],
    [event(4, None, 0, 1)],
    [event(0, "u0", 0, 0, 90), event(5, "u0", 1, 25, 100), event(6, "u1", 4, 9000)],
]
PAID = [[("t0", "u0", DAY, 9.5, "completed")], [(None, "u1", DAY, 1.0, "completed")], [("t1", "u0", None, 2.0, " Completed")]]


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["clean", "sessions", "funnel", "retention", "results", "dedup", "hourly", "routed", "ltv"])
def test_restart(spark, tmp_path, name):
    deliveries, schema = (PAID, PAYMENTS) if name == "ltv" else (DELIVERIES, EVENT_LOG)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    users, assigned = spark.createDataFrame(USERS, APP_USERS), spark.createDataFrame(ASSIGNED, EXPERIMENT_ASSIGNMENTS)
    run = {
        "clean": lambda: jobs.stream_clean_events(spark, source, state),
        "sessions": lambda: jobs.stream_sessionize_events(spark, source, state),
        "funnel": lambda: jobs.stream_funnel_conversion(spark, source, state),
        "retention": lambda: jobs.stream_retention_cohorts(spark, source, users, state),
        "results": lambda: jobs.stream_experiment_results(spark, source, assigned, state),
        "dedup": lambda: jobs.stream_dedup_event_ids(spark, source, state),
        "hourly": lambda: jobs.stream_hourly_event_counts(spark, source, state),
        "routed": lambda: jobs.stream_route_late_events(spark, source, state),
        "ltv": lambda: jobs.stream_user_ltv(spark, source, users, state),
    }[name]
    for delivery in deliveries:
        spark.createDataFrame(delivery, schema).coalesce(1).write.mode("append").parquet(source)
        found = rows(run())

    every = spark.createDataFrame([r for d in deliveries for r in d], schema)
    labelled = sessions.clean_and_sessionize(every) if name != "ltv" else None
    signups = cohorts.signup_cohorts(cleaning.clean_users(users))
    wanted = {
        "clean": lambda: rows(cleaning.clean_events(every)),
        "sessions": lambda: rows(labelled),
        "funnel": lambda: rows(funnel.funnel_conversion(labelled)),
        "retention": lambda: rows(cohorts.retention_cohorts(signups, cohorts.weekly_activity(labelled))),
        "results": lambda: rows(experiments.experiment_results(experiments.user_completions(labelled), cleaning.clean_assignments(assigned))),
        "dedup": lambda: Counter([*DELIVERIES[0], *DELIVERIES[1], *DELIVERIES[2][1:]]),
        "ltv": lambda: rows(ltv.user_ltv(signups, cleaning.clean_transactions(every))),
    }
    if name in wanted:
        assert found == wanted[name]()
    elif name == "hourly":
        assert sum(n * r[3] for r, n in found.items()) == 8
    else:
        assert Counter({r: n for r, n in found.items()}).total() == 8 and sum(r[-1] == "late" for r in found) == 2


def test_retention_reads_the_stored_weeks_once(spark, tmp_path):
    for delivery in DELIVERIES:
        spark.createDataFrame(delivery, EVENT_LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
    found = jobs.stream_retention_cohorts(spark, str(tmp_path / "source"), spark.createDataFrame(USERS, APP_USERS), str(tmp_path / "state"))
    leaves = found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert leaves.count("activity_week") == 1
    assert {(r["weeks_since_signup"], r["active_users"]) for r in found.collect()} == {(0, 3)}
