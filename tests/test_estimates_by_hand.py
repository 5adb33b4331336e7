"""Curves, tests and estimates against plain Python over the same cleaned rows, and on data made to have a known answer."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from cohortly.functions.expressions import FUNNEL_STEPS
from cohortly.operators.activity import unusual_event_days
from cohortly.operators.experiments import adjusted_revenue_effect, around_enrolment, enrolled_units, experiment_anytime_test, experiment_revenue_effect
from cohortly.operators.funnel import funnel_step_value
from cohortly.operators.ltv import first_payment_curve, time_to_first_purchase
from cohortly.plans.tables import Tables
from tests.conftest import data_root
from tests.test_plans import plan_text

EVENTS = "event_id string, user_id string, event_name string, event_timestamp timestamp_ntz"
USERS = "user_id string, signup_date date, country string, plan_type string, email string"
PAYMENTS = "transaction_id string, user_id string, transaction_timestamp timestamp_ntz, amount decimal(10,2), status string"
ENROLMENTS = "user_id string, experiment_name string, variant string, assigned_at timestamp_ntz"
DAY = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    return Tables(spark, os.path.join(data_root(), request.param))


def close(a, b) -> bool:
    return a is b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def enrolled(assignments) -> dict[tuple, dt.datetime]:
    units = {}
    for r in assignments.collect():
        if r["assigned_at"]:
            unit = r["experiment_name"], r["variant"], r["user_id"]
            units[unit] = min(units.get(unit, r["assigned_at"]), r["assigned_at"])
    return units


def test_first_payment_curve(tables):
    last = max(r[0] for r in tables.transactions.select("transaction_timestamp").collect() if r[0]).date()
    cohorts = defaultdict(list)
    for _, signup, _, days in time_to_first_purchase(tables.users, tables.transactions).collect():
        day = None if signup is None else (last - signup).days if days is None else max(days, 0)
        if day is not None and day >= 0:
            cohorts[signup - dt.timedelta(days=signup.weekday())].append((day, days is not None))
    wanted = {}
    for week, people in cohorts.items():
        unpaid = 1.0
        for day in sorted({day for day, paid in people if paid}):
            at_risk, first = sum(d >= day for d, _ in people), people.count((day, True))
            unpaid *= 1 - first / at_risk
            wanted[week, day] = at_risk, first, 1 - unpaid
    found = {tuple(r)[:2]: tuple(r)[2:] for r in first_payment_curve(tables.users, tables.transactions).collect()}
    assert found.keys() == wanted.keys()
    assert all(found[k][:2] == w[:2] and close(found[k][2], w[2]) for k, w in wanted.items())


def test_users_observed_briefly_do_not_count_as_never_paying(spark):
    signups = {"a": 0, "b": 0, "c": 0, "d": 4, "e": 4, "late": 6}
    users = spark.createDataFrame([(u, DAY.date() + dt.timedelta(days=d), None, None, None) for u, d in signups.items()], USERS)
    paid = [("1", "a", DAY + dt.timedelta(days=1), 5.0, "completed"), ("2", "b", DAY + dt.timedelta(days=3), 5.0, "completed"), ("3", "c", DAY + dt.timedelta(days=5), 5.0, "failed")]
    payments = spark.createDataFrame([(*p[:3], None, p[4]) for p in paid], PAYMENTS)
    # Two users are observed for one day only: of the other two at risk on day 3, one pays.
    assert [tuple(r)[1:] for r in first_payment_curve(users, payments).orderBy("day").collect()] == [(1, 5, 1, pytest.approx(0.2)), (3, 2, 1, pytest.approx(0.6))]


def test_adjusted_effect_is_a_least_squares_fit(tables):
    paid, seen = defaultdict(list), defaultdict(list)
    for r in tables.transactions.where("status = 'completed' and amount is not null and transaction_timestamp is not null").collect():
        paid[r["user_id"]].append((r["transaction_timestamp"], float(r["amount"])))
    for r in tables.events.where("event_timestamp is not null").collect():
        seen[r["user_id"]].append(r["event_timestamp"])
    rows = defaultdict(list)
    for (name, arm, user), since in enrolled(tables.assignments).items():
        after, before = (sum(v for at, v in paid[user] if (at >= since) == later) for later in (True, False))
        rows[name].append((1, arm == "treatment", before, sum(at < since for at in seen[user]), after))
    plain = {r["experiment_name"]: r for r in experiment_revenue_effect(tables.assignments, tables.transactions).collect()}
    found = {r["experiment_name"]: r for r in adjusted_revenue_effect(tables.assignments, tables.transactions, tables.events).collect()}
    assert found.keys() == plain.keys() and found
    for name, r in found.items():
        data = np.array(rows[name], float)
        terms = [0, 1]
        for term in (2, 3):
            terms += [term] if np.linalg.matrix_rank(data[:, [*terms, term]]) > len(terms) else []
        fit = np.linalg.lstsq(data[:, terms], data[:, 4], rcond=None)[0]
        left = data[:, 4] - data[:, terms[2:]] @ fit[2:]
        se2 = sum(left[data[:, 1] == arm].var(ddof=1) / (data[:, 1] == arm).sum() for arm in (0, 1))
        half = 1.959964 * math.sqrt(se2)
        assert all(close(a, b) for a, b in zip((r["diff"], r["ci_low"], r["ci_high"]), (fit[1], fit[1] - half, fit[1] + half)))
        assert close(r["variance_ratio"], se2 / ((plain[name]["ci_high"] - plain[name]["diff"]) / 1.959964) ** 2)


def test_earlier_payments_sharpen_the_effect(spark):
    dice = np.random.default_rng(3)
    people = [(f"u{i}", ("control", "treatment")[i % 2], float(dice.integers(1, 100))) for i in range(400)]
    enrolments = spark.createDataFrame([(u, "x", arm, DAY) for u, arm, _ in people], ENROLMENTS)
    payments = [(u, DAY + dt.timedelta(days=d), p + (d > 0) * (5 * (arm == "treatment") + int(dice.integers(0, 4)))) for u, arm, p in people for d in (-1, 1)]
    rows = spark.createDataFrame(payments, "user_id string, transaction_timestamp timestamp_ntz, amount double")
    rows = rows.selectExpr("'t' as transaction_id", "user_id", "transaction_timestamp", "cast(amount as decimal(10,2)) as amount", "'completed' as status")
    nothing = spark.createDataFrame([], EVENTS)
    found = adjusted_revenue_effect(enrolments, rows, nothing).first()
    assert found["variance_ratio"] < 0.01 and found["ci_low"] < 5 < found["ci_high"] < 5.5
    # Without anything before enrolment, the plain difference and its interval are left.
    later = rows.where(rows["transaction_timestamp"] > DAY)
    same, plain = adjusted_revenue_effect(enrolments, later, nothing).first(), experiment_revenue_effect(enrolments, later).first()
    assert all(close(same[c], plain[c]) for c in ("diff", "ci_low", "ci_high")) and close(same["variance_ratio"], 1.0)


def test_payments_and_events_are_placed_around_enrolment_together(spark):
    # Made-up rows: one user enrolled twice in a day, with rows between, at and outside these times, and one without any rows.
    noon, hour = DAY + dt.timedelta(hours=12), dt.timedelta(hours=1)
    units = enrolled_units(spark.createDataFrame([("u", "x", "control", noon), ("u", "y", "treatment", noon + 2 * hour), ("v", "x", "control", DAY)], ENROLMENTS))
    rows = [("u", at, paid, acts) for at, paid, acts in ((noon - hour, 1, 1), (noon, 10, None), (noon + hour, 100, 1), (noon + 2 * hour, None, 1), (noon + 30 * hour, 1000, 1), (noon - 30 * hour, 10000, 1), (None, 5, 5))]
    found = around_enrolment(units, spark.createDataFrame(rows, "user_id string, at timestamp_ntz, paid long, acts long"), "paid", "acts")
    columns = ("paid_before", "paid_after", "acts_before", "acts_after")
    assert {(r["user_id"], r["experiment_name"]): tuple(r[c] for c in columns) for r in found.collect()} == {
        ("u", "x"): (10001, 1110, 2, 3),
        ("u", "y"): (10111, 1000, 3, 2),
        ("v", "x"): (0, 0, 0, 0),
    }
    # Each join sorts both of its sides in memory.
    payments, events = (spark.createDataFrame([], schema) for schema in (PAYMENTS, EVENTS))
    enrolments = spark.createDataFrame([("u", "x", "control", noon)], ENROLMENTS)
    assert len(re.findall(r"Join .*Outer|Join .*Inner", plan_text(adjusted_revenue_effect(enrolments, payments, events)))) <= 2


def test_anytime_test(tables):
    week = dt.timedelta(days=7)
    timed = tables.events.where("event_timestamp is not null").collect()
    latest, done = max(r["event_timestamp"] for r in timed), defaultdict(list)
    for r in timed:
        if r["event_name"] == "checkout_complete":
            done[r["user_id"]].append(r["event_timestamp"])
    entered = defaultdict(list)
    for (name, arm, user), since in enrolled(tables.assignments).items():
        if since + week <= latest:
            entered[name].append(((since + week).date(), arm, any(since <= at < since + week for at in done[user])))
    wanted = {}
    for name, units in entered.items():
        signal = False
        for day in sorted({u[0] for u in units}):
            arms = [[y for d, arm, y in units if d <= day and arm == a] for a in ("control", "treatment")]
            diff = np.mean(arms[1]) - np.mean(arms[0]) if all(arms) else None
            v = sum(np.var(a, ddof=1) / len(a) for a in arms) if min(map(len, arms)) >= 100 else 0
            half = math.sqrt(v * (v + 0.0004) / 0.0004 * math.log((v + 0.0004) / (0.0025 * v))) if v else None
            signal |= half is not None and abs(diff) > half
            wanted[name, day] = (*map(len, arms), diff, None if half is None else diff - half, None if half is None else diff + half, signal)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in experiment_anytime_test(tables.assignments, tables.events).collect()}
    assert found.keys() == wanted.keys()
    assert all(all(map(close, found[k], w)) for k, w in wanted.items())


def test_reading_the_anytime_test_daily_gives_few_false_alarms(spark):
    dice, enrolments, events = np.random.default_rng(9), [], []
    for i in range(150 * 600):
        user, at = f"u{i}", DAY + dt.timedelta(days=i % 600 // 10)
        effect = 0.4 if i < 10 * 600 and i % 2 else 0
        enrolments.append((user, f"{i // 600:03d}", ("control", "treatment")[i % 2], at))
        if dice.random() < 0.3 + effect:
            events.append((user, user, "checkout_complete", at))
    events.append(("end", "end", "page_view", DAY + dt.timedelta(days=100)))
    found = experiment_anytime_test(spark.createDataFrame(enrolments, ENROLMENTS), spark.createDataFrame(events, EVENTS))
    alarms = {r["experiment_name"] for r in found.where("signal").collect()}
    assert {f"{i:03d}" for i in range(10)} <= alarms and len(alarms) <= 10 + 0.05 * 140


def test_funnel_step_value(tables):
    sessions = defaultdict(set)
    for r in tables.sessions.where("event_timestamp is not null").collect():
        if r["event_name"] in FUNNEL_STEPS:
            sessions[r["session_id"]].add((r["event_timestamp"], FUNNEL_STEPS.index(r["event_name"]) + 1))
    moves = Counter()
    for seen in sessions.values():
        path = [step for _, step in sorted(seen)]
        path = path[: path.index(5) + 1] if 5 in path else [*path, 0]
        moves.update(zip(["start", *path], path))
    visits = [sum(n for (a, _), n in moves.items() if a == step) for step in range(1, 5)]

    def completions(changed: int = 0) -> tuple[list[float], float]:
        """Chances per step, and completed paths, by following the moves for a long time."""
        share = np.zeros((6, 6))
        for (a, b), n in moves.items():
            if a != "start":
                share[a, b] = n / visits[a - 1]
        if changed and 0 < share[changed, 0] < 1:
            left = share[changed, 0]
            share[changed] *= (1 - 0.9 * left) / (1 - left)
            share[changed, 0] = 0.9 * left
        share[0, 0] = share[5, 5] = 1
        chance = np.linalg.matrix_power(share, 1 << 20)[:, 5]
        return chance, sum(moves["start", step] * chance[step] for step in range(1, 6))

    chance, before = completions()
    found = {r["step_order"]: r for r in funnel_step_value(tables.sessions).collect()}
    for step in range(1, 5):
        r = found[step]
        assert (r["funnel_step"], r["visits"]) == (FUNNEL_STEPS[step - 1], visits[step - 1])
        assert close(r["leave_rate"], moves[step, 0] / visits[step - 1]) and close(r["completion_probability"], chance[step])
        assert math.isclose(r["extra_completions"], completions(step)[1] - before, rel_tol=1e-6, abs_tol=1e-6)


def test_funnel_step_value_without_events(spark):
    nothing = spark.createDataFrame([], EVENTS + ", session_id string")
    assert [tuple(r)[2:] for r in funnel_step_value(nothing).collect()] == [(0, None, None, 0.0)] * 4


def test_unusual_event_days(tables):
    timed = tables.events.where("event_timestamp is not null").collect()
    counts = Counter((r["event_name"], r["event_timestamp"].date()) for r in timed)
    first, last = min(d for _, d in counts), max(d for _, d in counts)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in unusual_event_days(tables.events).collect()}
    assert len(found) == 5 * len(days)
    for step in FUNNEL_STEPS:
        a = [math.log(counts[step, d] + 1) for d in days]
        off = [x - median(a[max(0, i - 3) : i + 4]) for i, x in enumerate(a)]
        w = [median(off[i % 7 :: 7]) for i in range(len(days))]
        b = [x - y for x, y in zip(a, w)]
        level = [median(b[max(0, i - 5) : i + 6]) for i in range(len(days))]
        m = median(abs(x - y) for x, y in zip(b, level))
        for i, day in enumerate(days):
            score = (b[i] - level[i]) / (1.4826 * m) if m >= 1e-9 else None
            events, expected, scored, unusual = found[step, day]
            assert events == counts[step, day] and close(expected, math.exp(level[i] + w[i]) - 1) and close(scored, score)
            assert unusual == (score is not None and abs(score) > 5)


def test_an_outage_is_unusual_and_a_weekend_is_not(spark):
    dice, rows = np.random.default_rng(1), []
    for day in range(70):
        n = 200 + 2 * day
        n = 20 if day == 40 else n * 2 // 3 if day % 7 >= 5 else n
        rows += [(None, "u", "page_view", DAY + dt.timedelta(days=day, seconds=i)) for i in range(n + int(dice.integers(-15, 16)))]
    found = unusual_event_days(spark.createDataFrame(rows, EVENTS)).where("unusual").collect()
    assert [(r["event_name"], r["day"]) for r in found] == [("page_view", DAY.date() + dt.timedelta(days=40))]
    assert unusual_event_days(spark.createDataFrame([], EVENTS)).count() == 0
