"""Each data check is seen failing on bad input and passing on good input."""

from __future__ import annotations

import decimal

from cohortly.operators import quality

D = decimal.Decimal


def test_unique(spark):
    bad = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.check_unique(bad, "k").collect()] == [("a", 2)]
    good = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert quality.check_unique(good, "k").count() == 0


def test_not_null(spark):
    df = spark.createDataFrame([("a", "x"), (None, "y"), ("c", None)], "k string, v string")
    assert quality.check_not_null(df, "k").count() == 1
    assert quality.check_not_null(df, "k", "v").count() == 2
    assert quality.check_not_null(df.where("k is not null and v is not null"), "k", "v").count() == 0


def test_accepted_values(spark):
    df = spark.createDataFrame([("completed",), ("completed\t",), ("pending",), ("pending",), (None,)], "s string")
    rows = {tuple(r) for r in quality.check_accepted_values(df, "s", quality.TRANSACTION_STATUSES).collect()}
    assert rows == {("completed\t", 1), ("pending", 2)}
    good = spark.createDataFrame([("failed",), (None,)], "s string")
    assert quality.check_accepted_values(good, "s", quality.TRANSACTION_STATUSES).count() == 0


def test_relationship(spark):
    users = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    events = spark.createDataFrame([("e1", "u1"), ("e2", "u_ghost_1"), ("e3", None)], "event_id string, user_id string")
    orphans = quality.check_relationship(events, "user_id", users, "user_id").collect()
    assert [(r["event_id"], r["user_id"]) for r in orphans] == [("e2", "u_ghost_1")]
    assert quality.check_relationship(events.where("event_id = 'e1'"), "user_id", users, "user_id").count() == 0


def test_non_negative(spark):
    df = spark.createDataFrame(
        [("t1", D("-1.00")), ("t2", D("0.00")), ("t3", None), ("t1", D("-1.00"))], "transaction_id string, amount decimal(10,2)"
    )
    assert quality.check_non_negative(df).count() == 2
    assert quality.check_non_negative(df.where("amount >= 0")).count() == 0


def test_funnel_monotonic(spark):
    schema = "funnel_step string, step_order int, sessions_reached bigint"
    rising = spark.createDataFrame([("a", 1, 10), ("b", 2, 10), ("c", 3, 11), ("d", 4, None), ("e", 5, 3)], schema)
    rows = [tuple(r) for r in quality.check_funnel_monotonic(rising).collect()]
    assert rows == [("c", 3, 11, 10)]
    falling = spark.createDataFrame([("a", 1, 10), ("b", 2, 9)], schema)
    assert quality.check_funnel_monotonic(falling).count() == 0


def test_treatment_wins(spark):
    schema = "variant string, session_completion_rate_pct double"
    losing = spark.createDataFrame([("control", 10.0), ("treatment", 10.0)], schema)
    assert [tuple(r) for r in quality.check_treatment_wins(losing).collect()] == [(10.0, 10.0)]
    winning = spark.createDataFrame([("control", 9.0), ("treatment", 10.0)], schema)
    assert quality.check_treatment_wins(winning).count() == 0
    one_arm = spark.createDataFrame([("control", 9.0)], schema)
    assert quality.check_treatment_wins(one_arm).count() == 0


