"""Approximate and statistical queries against exact brute-force values on the test tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from cohortly.plans import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def _by_key(df, key_cols):
    return {tuple(r[k] for k in key_cols): r for r in df.collect()}


def test_approx_retention_within_five_percent(spark, sf001):
    exact = _by_key(jobs.retention_cohorts(spark, sf001), ["cohort_week", "weeks_since_signup"])
    est = _by_key(jobs.approx_retention_cohorts(spark, sf001), ["cohort_week", "weeks_since_signup"])
    assert exact.keys() == est.keys()
    for k, row in exact.items():
        assert abs(est[k]["active_users_est"] - row["active_users"]) <= 0.05 * row["active_users"]
        assert est[k]["cohort_size"] == row["cohort_size"]


def test_approx_funnel_and_experiment_users(spark, sf001):
    exact = _by_key(jobs.funnel_conversion(spark, sf001), ["funnel_step"])
    est = _by_key(jobs.approx_funnel_conversion(spark, sf001), ["funnel_step"])
    assert exact.keys() == est.keys()
    for k, row in exact.items():
        assert abs(est[k]["sessions_est"] - row["sessions_reached"]) <= 0.05 * row["sessions_reached"]
    exact = _by_key(jobs.experiment_results(spark, sf001), ["variant"])
    est = _by_key(jobs.approx_experiment_users(spark, sf001), ["variant"])
    for k, row in exact.items():
        assert abs(est[k]["users_est"] - row["users"]) <= 0.05 * row["users"]
        assert est[k]["total_sessions"] == row["total_sessions"]


def test_approx_daily_active_users(spark, sf001):
    exact = _by_key(jobs.daily_active_users(spark, sf001), ["activity_date"])
    est = _by_key(jobs.approx_daily_active_users(spark, sf001), ["activity_date"])
    assert exact.keys() == est.keys()
    for k, row in exact.items():
        assert abs(est[k]["dau_est"] - row["dau"]) <= 0.05 * row["dau"]
        assert abs(est[k]["wau_est"] - row["wau"]) <= 0.05 * row["wau"]
        assert est[k]["events"] == row["events"]


def _rank_ok(values, q, x):
    values = np.asarray(values, dtype=float)
    n = len(values)
    return (values <= x).sum() >= (q - 0.01) * n and (values < x).sum() <= (q + 0.01) * n


def test_duration_quantiles_rank_error(spark, sf001):
    summary = jobs.session_summary(spark, sf001).where("started_at is not null").collect()
    durations = [(r["ended_at"] - r["started_at"]).total_seconds() for r in summary]
    rows = jobs.approx_session_duration_quantiles(spark, sf001).collect()
    assert sorted(r["quantile"] for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["sessions"] == len(durations)
        assert _rank_ok(durations, r["quantile"], r["duration_est"])


def test_ltv_quantiles_rank_error(spark, sf001):
    ltv = jobs.user_ltv(spark, sf001).where("cohort_week is not null").collect()
    by_week: dict = {}
    for r in ltv:
        by_week.setdefault(r["cohort_week"], []).append(float(r["ltv"]))
    for r in jobs.approx_ltv_quantiles(spark, sf001).collect():
        values = by_week[r["cohort_week"]]
        assert r["users"] == len(values)
        assert _rank_ok(values, 0.5, r["ltv_p50_est"])
        assert _rank_ok(values, 0.9, r["ltv_p90_est"])


def test_significance_and_sample_ratio_match_closed_forms(spark, sf001):
    from statistics import NormalDist

    by_exp = _by_key(jobs.experiment_results_by_experiment(spark, sf001), ["experiment_name", "variant"])
    for r in jobs.experiment_significance(spark, sf001).collect():
        c, t = by_exp[(r["experiment_name"], "control")], by_exp[(r["experiment_name"], "treatment")]
        pc, pt = c["completed_sessions"] / c["total_sessions"], t["completed_sessions"] / t["total_sessions"]
        p = (c["completed_sessions"] + t["completed_sessions"]) / (c["total_sessions"] + t["total_sessions"])
        z = (pt - pc) / math.sqrt(p * (1 - p) * (1 / c["total_sessions"] + 1 / t["total_sessions"]))
        assert r["diff"] == pytest.approx(pt - pc, abs=1e-12)
        assert r["z"] == pytest.approx(z, rel=1e-9)
        assert r["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-6)
    for r in jobs.experiment_sample_ratio(spark, sf001).collect():
        n = r["control_users"] + r["treatment_users"]
        e = n / 2
        chi = ((r["control_users"] - e) ** 2 + (r["treatment_users"] - e) ** 2) / e
        assert r["chi_square"] == pytest.approx(chi)
        assert r["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(math.sqrt(chi))), abs=1e-6)
        assert r["mismatch"] == (r["p_value"] < 0.001)


def test_bootstrap_interval_matches_a_brute_force_bootstrap(spark, sf001):
    row = jobs.bootstrap_uplift_interval(spark, sf001).collect()[0]
    assignments = jobs.clean_assignments(spark, sf001).where("experiment_name = 'checkout_flow_b'")
    units = (
        assignments.select("user_id", "variant")
        .distinct()
        .join(jobs.user_completions(spark, sf001), "user_id", "left")
        .fillna(0, ["total_sessions", "completed_sessions"])
        .collect()
    )
    x = {v: np.array([u["completed_sessions"] for u in units if u["variant"] == v], float) for v in ("control", "treatment")}
    n = {v: np.array([u["total_sessions"] for u in units if u["variant"] == v], float) for v in ("control", "treatment")}
    rate = {v: x[v].sum() / n[v].sum() for v in x}
    diff = rate["treatment"] - rate["control"]
    se = math.sqrt(sum(((x[v] - rate[v] * n[v]) ** 2).sum() / n[v].sum() ** 2 for v in x))
    # Drawing users with replacement within each arm, many times.
    rng = np.random.default_rng(7)
    draws = []
    for _ in range(4000):
        r = {}
        for v in x:
            idx = rng.integers(0, len(x[v]), len(x[v]))
            r[v] = x[v][idx].sum() / n[v][idx].sum()
        draws.append(r["treatment"] - r["control"])
    low, high = np.percentile(draws, [2.5, 97.5])
    assert row["diff"] == pytest.approx(diff, abs=1e-12)
    assert abs(row["ci_low"] - low) <= 0.15 * se * 1.959964
    assert abs(row["ci_high"] - high) <= 0.15 * se * 1.959964


def test_purchase_propensity_beats_the_base_rate(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = jobs.purchase_propensity(spark, data_dir).collect()
    test = [r for r in rows if r["in_test"]]
    train = [r for r in rows if not r["in_test"]]
    assert len(test) >= 1000
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    labels = np.array([r["label"] for r in test])
    scores = np.array([r["score"] for r in test])
    base = np.mean([r["label"] for r in train])
    assert np.mean((scores - labels) ** 2) <= np.mean((base - labels) ** 2)
    pos, neg = scores[labels == 1], scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert greater >= 0.52
