"""A small made-up shop whose every result can be worked out by hand.

2026-03-01 is a Sunday, so it belongs to the week of 2026-02-23.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cohortly.operators import activity, cube, experiments, ltv
from cohortly.operators.experiments import experiment_revenue_effect
from cohortly.operators.funnel import funnel_by_group
from cohortly.plans import jobs
from cohortly.plans.tables import Tables
from cohortly.sources.raw import read_csv
from cohortly.sources.schemas import EVENT_LOG, RAW_TABLES


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2026-{text}")


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-{text}")


USERS = [
    ("u_1", day("03-01"), "gb", "FREE", " A@EXAMPLE.COM "),
    ("u_2", day("03-02"), "US", "paid", None),
    ("u_3", day("03-08"), "DE", "free", "c@example.com"),
    ("u_4", day("03-04"), "FR", "free", "d@example.com"),
    (None, day("03-02"), "ES", "free", None),
]
EVENTS = [
    ("e01", "u_1", "page_view", at("03-01 10:00:00")),
    ("e02", "u_1", "signup", at("03-01 10:30:59")),
    ("e03", "u_1", "add_to_cart", at("03-01 10:32:00")),
    ("e04", "u_1", "checkout_start", at("03-01 10:33:00")),
    ("e05", "u_1", "checkout_complete", at("03-01 10:34:00")),
    ("e06", "u_1", "page_view", at("03-09 09:00:00")),
    ("e07", "u_2", "page_view", at("03-02 10:00:59")),
    ("e08", "u_2", "page_view", at("03-02 10:31:00")),
    ("e08", "u_2", "page_view", at("03-02 10:31:00")),
    ("e09", "u_2", " SIGNUP ", at("03-02 10:32:00")),
    ("e10", "u_3", "page_view", at("03-01 12:00:00")),
    ("e11", "u_3", "page_view", at("03-09 00:00:00")),
    ("e12", "u_ghost", "checkout_complete", at("03-05 08:00:00")),
    ("e13", None, "page_view", at("03-05 09:00:00")),
]
PAYMENTS = [
    ("t1", "u_1", at("03-01 10:34:00"), 100.0, "completed"),
    ("t2", "u_1", at("03-02 09:00:00"), -10.0, " Completed"),
    ("t3", "u_2", at("03-03 09:00:00"), 50.0, "refunded"),
    ("t4", "u_3", at("03-09 09:00:00"), 20.0, "completed"),
    ("t5", "u_ghost", at("03-05 08:00:00"), 5.0, "completed"),
    (None, "u_2", at("03-04 09:00:00"), 9.0, "completed"),
]
ASSIGNMENTS = [
    ("u_1", "exp_1", "treatment", at("03-03 00:00:00")),
    ("u_2", "exp_1", "control", at("03-02 00:00:00")),
    ("u_3", "exp_1", "Control ", at("03-08 00:00:00")),
    ("u_4", "exp_1", "control", at("03-04 00:00:00")),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    rows = {
        "app_users": USERS,
        "event_log": [(*event, at("03-31 00:00:00")) for event in EVENTS],
        "payments": PAYMENTS,
        "experiment_assignments": ASSIGNMENTS,
    }
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> set[tuple]:
    collected = [tuple(r) for r in df.collect()]
    assert len(collected) == len(set(collected))
    return set(collected)


MONEY = {"u_1": Decimal("90.00"), "u_2": Decimal("0.00"), "u_3": Decimal("20.00"), "u_4": Decimal("0.00")}
W1, W2, W3 = day("02-23"), day("03-02"), day("03-09")
EXPECTED = {
    "clean_users": {
        ("u_1", day("03-01"), "GB", "free", "a@example.com"),
        ("u_2", day("03-02"), "US", "paid", None),
        ("u_3", day("03-08"), "DE", "free", "c@example.com"),
        ("u_4", day("03-04"), "FR", "free", "d@example.com"),
    },
    "clean_transactions": {
        ("t1", "u_1", at("03-01 10:34:00"), Decimal("100.00"), "completed"),
        ("t2", "u_1", at("03-02 09:00:00"), Decimal("-10.00"), "completed"),
        ("t3", "u_2", at("03-03 09:00:00"), Decimal("50.00"), "refunded"),
        ("t4", "u_3", at("03-09 09:00:00"), Decimal("20.00"), "completed"),
        ("t5", "u_ghost", at("03-05 08:00:00"), Decimal("5.00"), "completed"),
    },
    "clean_assignments": {a for a in ASSIGNMENTS if a[0] != "u_3"},
    "session_step_flags": {
        ("u_1_s1", 1, 1, 1, 1, 1),
        ("u_1_s2", 1, 0, 0, 0, 0),
        ("u_2_s1", 1, 0, 0, 0, 0),
        ("u_2_s2", 1, 1, 0, 0, 0),
        ("u_3_s1", 1, 0, 0, 0, 0),
        ("u_3_s2", 1, 0, 0, 0, 0),
        ("u_ghost_s1", 0, 0, 0, 0, 1),
    },
    "funnel_conversion": {
        ("page_view", 1, 6),
        ("signup", 2, 2),
        ("add_to_cart", 3, 1),
        ("checkout_start", 4, 1),
        ("checkout_complete", 5, 2),
    },
    "ordered_funnel": {
        ("page_view", 1, 6, 100.0),
        ("signup", 2, 2, 33.3),
        ("add_to_cart", 3, 1, 16.7),
        ("checkout_start", 4, 1, 16.7),
        ("checkout_complete", 5, 1, 16.7),
    },
    "signup_cohorts": {("u_1", W1), ("u_2", W2), ("u_3", W2), ("u_4", W2)},
    "cohort_sizes": {(W1, 1), (W2, 3)},
    "weekly_activity": {("u_1", W1), ("u_1", W3), ("u_2", W2), ("u_3", W1), ("u_3", W3), ("u_ghost", W2)},
    "retention_cohorts": {(W1, 0, 1, 1, 100.0), (W1, 2, 1, 1, 100.0), (W2, 0, 1, 3, 33.3), (W2, 1, 1, 3, 33.3)},
    "user_ltv": {
        ("u_1", W1, MONEY["u_1"], 2),
        ("u_2", W2, MONEY["u_2"], 0),
        ("u_3", W2, MONEY["u_3"], 1),
        ("u_4", W2, MONEY["u_4"], 0),
    },
    "cohort_ltv": {(W1, 1, 90.0, Decimal("90.00")), (W2, 3, 6.67, Decimal("20.00"))},
    "user_completions": {("u_1", 2, 1), ("u_2", 2, 0), ("u_3", 2, 0), ("u_ghost", 1, 1)},
    "experiment_results": {("control", 1, 2, 0, 0.0), ("treatment", 1, 2, 1, 50.0)},
    "funnel_summary": {(6, 2, 33.3)},
    "weekly_growth_accounting": {(W1, 2, 2, 0, 0, 0), (W2, 2, 2, 0, 0, 2), (W3, 2, 0, 0, 2, 2)},
    "reconcile_checkouts": {
        ("u_1", at("03-01 10:34:00"), True, 1, Decimal("100.00"), "matched"),
        ("u_1", at("03-02 09:00:00"), False, 1, Decimal("-10.00"), "missing_checkout"),
        ("u_2", at("03-03 09:00:00"), False, 1, Decimal("50.00"), "missing_checkout"),
        ("u_3", at("03-09 09:00:00"), False, 1, Decimal("20.00"), "missing_checkout"),
        ("u_ghost", at("03-05 08:00:00"), True, 1, Decimal("5.00"), "matched"),
    },
}


@pytest.mark.parametrize("name", EXPECTED)
def test_results_worked_out_by_hand(spark, shop, name):
    assert rows(getattr(jobs, name)(spark, shop)) == EXPECTED[name]


def test_session_of_each_event(spark, shop):
    labels = {(r.event_id, r.session_id) for r in jobs.sessionize_events(spark, shop).collect()}
    assert labels == {
        *[(f"e0{i}", "u_1_s1") for i in range(1, 6)],
        ("e06", "u_1_s2"),
        ("e07", "u_2_s1"),
        ("e08", "u_2_s2"),
        ("e09", "u_2_s2"),
        ("e10", "u_3_s1"),
        ("e11", "u_3_s2"),
        ("e12", "u_ghost_s1"),
    }


def test_rejected_events(spark, shop):
    rejected = jobs.rejected_events(spark, shop).select("event_id", "reason")
    assert rows(rejected) == {("e08", "duplicate"), ("e13", "null_user")}


def test_uplift(spark, shop):
    uplift = jobs.experiment_uplift(spark, shop).first()
    assert 50.0 in tuple(uplift) and uplift[-1] is None


def test_user_segments(spark, shop):
    t = Tables(spark, shop)
    subscriber = spark.createDataFrame([("u_5", day("03-04"), "FR", "paid", None)], RAW_TABLES["app_users"])
    segments = activity.user_segments(t.users.unionByName(subscriber), t.sessions, t.transactions)
    assert rows(segments.select("user_id", "segment")) == {
        ("u_1", "repeat_buyer"),
        ("u_2", "engaged_browser"),
        ("u_3", "buyer"),
        ("u_4", "inactive"),
        ("u_5", "dormant_subscriber"),
    }


def test_daily_cumulative_results(spark, shop):
    result = rows(jobs.experiment_daily_cumulative(spark, shop))
    days = [day(f"03-0{i}") for i in range(1, 10)]
    assert result == {
        *[("exp_1", "treatment", d, 1, 1, 1, 100.0) for d in days[:-1]],
        ("exp_1", "treatment", days[-1], 1, 2, 1, 50.0),
        ("exp_1", "control", days[0], 0, 0, 0, None),
        *[("exp_1", "control", d, 1, 2, 0, 0.0) for d in days[1:]],
    }


def test_groups_without_sessions_have_zeros(spark, shop):
    t = Tables(spark, shop)
    funnel = funnel_by_group(t.sessions, t.users, "country")
    assert {r.sessions_reached for r in funnel.where("country = 'FR'").collect()} == {0}
    assert funnel.where("country = 'FR'").count() == 5


def test_metrics_cube(spark, shop):
    t = Tables(spark, shop)
    arms = experiments.experiment_assignments_of(t.assignments, "exp_1")
    # A second record of the same user, in another country: counted there and once in the total.
    moved = spark.createDataFrame([("u_1", day("03-01"), "US", "free", None)], RAW_TABLES["app_users"])
    result = rows(cube.metrics_cube(t.users.unionByName(moved), arms, t.completions, ltv.completed_totals(t.transactions)))
    assert {r for r in result if r[0] in ("", "plan_type", "variant")} == {
        ("", None, None, None, 4, 6, 1, Decimal("110.00")),
        ("plan_type", None, "free", None, 3, 4, 1, Decimal("110.00")),
        ("plan_type", None, "paid", None, 1, 2, 0, Decimal("0.00")),
        ("variant", None, None, "treatment", 1, 2, 1, Decimal("90.00")),
        ("variant", None, None, "control", 2, 2, 0, Decimal("0.00")),
        ("variant", None, None, None, 1, 2, 0, Decimal("20.00")),
    }
    assert ("country", "US", None, None, 2, 4, 1, Decimal("90.00")) in result
    assert len({r[0] for r in result}) == 8


def test_revenue_effect_counts_payments_from_enrolment_on(spark):
    enrolled = at("03-02 12:00:00")
    units = [("a", "control"), ("b", "control"), ("c", "treatment"), ("d", "treatment")]
    assignments = spark.createDataFrame(
        [(u, "exp", v, enrolled) for u, v in units] + [("a", "exp", "control", at("03-05 00:00:00")), ("a", "lone", "control", enrolled)],
        RAW_TABLES["experiment_assignments"],
    )
    payments = spark.createDataFrame(
        [
            ("1", "a", at("03-02 11:59:59"), 99.0, "completed"),
            ("2", "a", enrolled, 2.0, "completed"),
            ("3", "c", at("03-04 00:00:00"), 6.0, "completed"),
            ("4", "c", at("03-04 00:00:00"), 4.0, "refunded"),
            ("5", "d", at("03-02 13:00:00"), 3.0, "completed"),
            ("6", "d", at("03-09 00:00:00"), -1.0, "completed"),
            ("7", "d", None, 50.0, "completed"),
        ],
        RAW_TABLES["payments"],
    )
    [row] = experiment_revenue_effect(assignments, payments).collect()
    # Revenue: a 2, b 0, c 6, d 2; variances 2 and 8 over two units each.
    assert tuple(row)[:6] == ("exp", 2, 2, 1.0, 4.0, 3.0)
    half = 1.959964 * 5**0.5
    assert (row.ci_low, row.ci_high) == pytest.approx((3 - half, 3 + half))


def test_weekly_growth_keeps_weeks_without_activity(spark):
    weeks = spark.createDataFrame([("a", W1), ("b", W1), ("a", day("03-23")), ("c", None)], "user_id string, activity_week date")
    assert rows(activity.weekly_growth_accounting(weeks)) == {
        (W1, 2, 2, 0, 0, 0),
        (W2, 0, 0, 0, 0, 2),
        (W3, 0, 0, 0, 0, 0),
        (day("03-16"), 0, 0, 0, 0, 0),
        (day("03-23"), 1, 0, 0, 1, 0),
    }


def test_counting_a_malformed_file_fails(spark, tmp_path):
    header = ",".join(EVENT_LOG.names)
    (tmp_path / "part.csv").write_text(f"{header}\ne1,u_1,signup,not a time,2026-03-01T00:00:00.000000\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path), EVENT_LOG).count()
