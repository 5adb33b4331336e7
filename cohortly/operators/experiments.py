"""A/B experiment results, tests and monitoring.

Sessions are reduced to one row per user (session and completion counts) in a
two-level aggregate before they meet the assignments, so the join moves one row
per user. Rates are ratios of sums, as percentages rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import (
    chi_square_1df_p_value,
    percent,
    round_half_up,
    trim_spaces,
    two_sided_p_value,
)

MAIN_EXPERIMENT = "checkout_flow_b"
ARMS = ("control", "treatment")
UNIT = ["experiment_name", "variant", "user_id"]
# Half the width of a 95% interval, in standard errors.
Z_95 = 1.959964


def user_completions(sessions: DataFrame, goal: str = "checkout_complete") -> DataFrame:
    """Per user: distinct sessions and sessions containing the goal event."""
    per_session = sessions.groupBy("user_id", "session_id").agg(
        F.max(F.when(F.col("event_name") == goal, 1).otherwise(0)).alias("_completed")
    )
    return per_session.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("_completed").cast("long").alias("completed_sessions"),
    )


def _results(pairs: DataFrame, keys: list[str]) -> DataFrame:
    out = pairs.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("total_sessions").cast("long").alias("total_sessions"),
        F.sum("completed_sessions").cast("long").alias("completed_sessions"),
    )
    return out.withColumn(
        "session_completion_rate_pct",
        round_half_up(percent(F.col("completed_sessions"), F.col("total_sessions")), 2),
    )


def experiment_results(completions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per variant over every assignment row (experiments mixed, as the dashboard reads it)."""
    pairs = assignments.select("user_id", "variant").join(completions, "user_id", "inner")
    return _results(pairs, ["variant"])


def experiment_results_by_experiment(completions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per (experiment_name, variant), so experiments are not mixed."""
    pairs = assignments.select("user_id", "experiment_name", "variant").join(completions, "user_id", "inner")
    return _results(pairs, ["experiment_name", "variant"])


def experiment_assignments_of(assignments: DataFrame, experiment: str = MAIN_EXPERIMENT) -> DataFrame:
    """Distinct (user_id, variant) pairs of one experiment."""
    return assignments.where(F.col("experiment_name") == experiment).select("user_id", "variant").distinct()


def experiment_significance(by_experiment: DataFrame) -> DataFrame:
    """Pooled two-proportion z test of session completion, treatment against control."""
    arms = by_experiment.groupBy("experiment_name").agg(
        *[
            F.max(F.when(F.col("variant") == v, F.col(c))).alias(f"{c}_{v}")
            for v in ("control", "treatment")
            for c in ("total_sessions", "completed_sessions")
        ],
        F.count(F.when(F.col("variant") == "control", 1)).alias("_has_c"),
        F.count(F.when(F.col("variant") == "treatment", 1)).alias("_has_t"),
    )
    arms = arms.where((F.col("_has_c") > 0) & (F.col("_has_t") > 0))
    n_c = F.col("total_sessions_control").cast("double")
    x_c = F.col("completed_sessions_control").cast("double")
    n_t = F.col("total_sessions_treatment").cast("double")
    x_t = F.col("completed_sessions_treatment").cast("double")
    p_c = F.try_divide(x_c, n_c)
    p_t = F.try_divide(x_t, n_t)
    pooled = F.try_divide(x_c + x_t, n_c + n_t)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n_c) + F.try_divide(F.lit(1.0), n_t)))
    out = arms.select(
        "experiment_name",
        p_c.alias("control_rate"),
        p_t.alias("treatment_rate"),
        (p_t - p_c).alias("diff"),
        F.when(se > 0, (p_t - p_c) / se).alias("z"),
    )
    return out.withColumn("p_value", two_sided_p_value(F.col("z")))


def experiment_sample_ratio(assignments: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Chi-square test of assigned users per arm against an even split, per experiment."""
    counts = assignments.groupBy("experiment_name").agg(
        F.count_distinct(F.when(F.col("variant") == "control", F.col("user_id"))).alias("control_users"),
        F.count_distinct(F.when(F.col("variant") == "treatment", F.col("user_id"))).alias("treatment_users"),
    )
    n = (F.col("control_users") + F.col("treatment_users")).cast("double")
    e = n / F.lit(2.0)
    chi = F.when(
        n > 0,
        ((F.col("control_users") - e) ** 2 + (F.col("treatment_users") - e) ** 2) / e,
    )
    out = counts.withColumn("chi_square", chi).withColumn("p_value", chi_square_1df_p_value(F.col("chi_square")))
    return out.withColumn("mismatch", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def assignment_conflicts(raw_assignments: DataFrame) -> DataFrame:
    """Users holding two or more distinct normalised variants of one experiment (raw rows)."""
    rows = raw_assignments.where(F.col("user_id").isNotNull()).withColumn(
        "_variant", F.lower(trim_spaces("variant"))
    )
    grouped = rows.groupBy("user_id", "experiment_name").agg(
        F.array_sort(F.collect_set("_variant")).alias("variants"),
        F.min("assigned_at").alias("first_assigned_at"),
        F.max("assigned_at").alias("last_assigned_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def experiment_daily_cumulative(summary: DataFrame, assignments: DataFrame) -> DataFrame:
    """Cumulative sessions, completions, users and rate per (experiment, variant, day).

    Days run from each experiment's first to last session date, gaps included.
    Sessions are counted per (user, day) before they meet the assignments. Users
    are counted at their first session day, so the cumulative distinct count is a
    running sum of first-seen users, not a distinct count per day.
    """
    keys = ["experiment_name", "variant"]
    pairs = assignments.select("user_id", *keys).distinct()
    per_user_day = (
        summary.where(F.col("started_at").isNotNull())
        .groupBy("user_id", F.col("started_at").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("completed").alias("completed_sessions"))
        .withColumn("users", (F.col("day") == F.min("day").over(Window.partitionBy("user_id"))).cast("int"))
    )
    counts = ["users", "sessions", "completed_sessions"]
    daily = per_user_day.join(pairs, "user_id", "inner").groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in counts])
    # One row per arm and day is left: each holds until the arm's next row, the first also before it, as zeros.
    arm, experiment = Window.partitionBy(*keys).orderBy("day"), Window.partitionBy("experiment_name")
    spans = daily.select(
        *keys,
        F.col("day").alias("_since"),
        *[F.sum(c).over(arm).cast("long").alias(c) for c in counts],
        F.when(F.lag("day").over(arm).isNull(), F.min("day").over(experiment)).otherwise(F.col("day")).alias("_from"),
        F.coalesce(F.date_sub(F.lead("day").over(arm), 1), F.max("day").over(experiment)).alias("_to"),
    )
    out = spans.select("*", F.explode(F.sequence("_from", "_to")).alias("day")).select(
        *keys, "day", *[F.when(F.col("day") >= F.col("_since"), F.col(c)).otherwise(0).alias(c) for c in counts]
    )
    return out.withColumn(
        "completion_rate_pct", round_half_up(percent(F.col("completed_sessions"), F.col("sessions")), 2)
    )


def bootstrap_uplift_interval(
    completions: DataFrame,
    assignments: DataFrame,
    experiment: str = MAIN_EXPERIMENT,
    resamples: int = 1000,
    seed: int = 20260302,
) -> DataFrame:
    """Percentile interval of the treatment minus control completion rate, by Poisson bootstrap.

    Each unit (a user holding an arm) gets an independent Poisson(1) weight per
    resample, drawn from a hash of (seed, resample, unit), which approximates
    drawing units with replacement within each arm. Weighted sums are combined
    per (resample, arm) map-side, so only ``resamples x 2`` rows reach the
    final aggregate; no unit list ever reaches the driver.
    """
    units = experiment_assignments_of(assignments, experiment).join(completions, "user_id", "left").select(
        "user_id",
        "variant",
        F.coalesce("completed_sessions", F.lit(0)).cast("double").alias("x"),
        F.coalesce("total_sessions", F.lit(0)).cast("double").alias("n"),
    )
    # Replicate 0 carries weight 1 for every unit and gives the point estimate.
    replicate = F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("b")
    draws = units.select("user_id", "variant", "x", "n", replicate)
    # Uniform in (0, 1) from a 64-bit hash of (seed, resample, user, arm).
    bits = F.lit(1 << 52)
    u = (F.abs(F.xxhash64(F.lit(seed), F.col("b"), F.col("user_id"), F.col("variant")) % bits).cast("double") + 0.5) / bits.cast("double")
    weight = F.when(F.col("b") == 0, F.lit(1.0)).otherwise(_poisson1_inverse_cdf(u))
    weighted = draws.withColumn("_w", weight).groupBy("b").agg(
        *[
            F.sum(F.when(F.col("variant") == v, F.col("_w") * F.col(c))).alias(f"{c}_{v}")
            for v in ("control", "treatment")
            for c in ("x", "n")
        ]
    )
    diffs = weighted.select(
        "b",
        (
            F.try_divide(F.col("x_treatment"), F.col("n_treatment"))
            - F.try_divide(F.col("x_control"), F.col("n_control"))
        ).alias("d"),
    )
    resampled = F.when(F.col("b") > 0, F.col("d"))
    return diffs.agg(
        F.max(F.when(F.col("b") == 0, F.col("d"))).alias("diff"),
        F.percentile(resampled, F.lit(0.025)).alias("ci_low"),
        F.percentile(resampled, F.lit(0.975)).alias("ci_high"),
    ).select(F.lit(experiment).alias("experiment_name"), "diff", "ci_low", "ci_high")


def _poisson1_inverse_cdf(u: F.Column, terms: int = 18) -> F.Column:
    """Poisson(1) variate from a uniform by inverting the cumulative distribution.

    P(K <= k) for mean 1 is exp(-1) * sum_{j<=k} 1/j!; what lies beyond eighteen
    terms is smaller than the steps of the uniform, so no larger variate can occur.
    """
    import math

    cumulative = 0.0
    expr = F.lit(terms)
    thresholds = []
    for k in range(terms):
        cumulative += math.exp(-1.0) / math.factorial(k)
        thresholds.append(cumulative)
    for k in reversed(range(terms)):
        expr = F.when(u <= F.lit(thresholds[k]), F.lit(k)).otherwise(expr)
    return expr.cast("double")


def enrolled_units(assignments: DataFrame) -> DataFrame:
    """A unit is a user in an arm of an experiment, enrolled there at the earliest given time."""
    timed = assignments.where(F.col("assigned_at").isNotNull())
    return timed.groupBy(*UNIT).agg(F.min("assigned_at").alias("enrolled_at"))


def around_enrolment(units: DataFrame, rows: DataFrame, *values: str) -> DataFrame:
    """Per unit, the sums of the ``values`` of ``rows(user_id, at, ...)`` before its enrolment and from then on, as ``<value>_before`` and ``<value>_after``.

    A user's rows are summed per day first, with a day cut at the times at which the
    user was enrolled, so a user with very many rows adds a few sums per day.
    """
    cuts = units.groupBy("user_id", F.col("enrolled_at").cast("date").alias("day")).agg(F.collect_set("enrolled_at").alias("cuts"))
    dated = rows.where(F.col("at").isNotNull()).withColumn("day", F.col("at").cast("date")).join(cuts, ["user_id", "day"], "left")
    last_cut = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("at")))
    since = F.coalesce(last_cut, F.col("day").cast("timestamp_ntz")).alias("since")
    parts = dated.groupBy("user_id", "day", since).agg(*[F.sum(v).alias(v) for v in values])
    later = F.col("since") >= F.col("enrolled_at")
    return units.join(parts, "user_id", "left").groupBy(*UNIT).agg(
        *[
            F.coalesce(F.sum(F.when(when, F.col(v))), F.lit(0)).cast("double").alias(f"{v}_{name}")
            for v in values
            for name, when in (("before", ~later), ("after", later))
        ]
    )


def completed_payments(transactions: DataFrame, status: str = "completed") -> DataFrame:
    paid = transactions.where((F.col("status") == status) & F.col("amount").isNotNull())
    return paid.select("user_id", F.col("transaction_timestamp").alias("at"), F.col("amount").alias("paid"))


def experiment_revenue_effect(assignments: DataFrame, transactions: DataFrame, status: str = "completed") -> DataFrame:
    """Mean revenue per enrolled user in both arms of each experiment, and their difference with a 95% interval.

    A unit earns the completed payments made at or after its enrolment. Experiments
    need two units in each arm.
    """
    revenue = around_enrolment(enrolled_units(assignments), completed_payments(transactions, status), "paid")
    arms = revenue.groupBy("experiment_name").agg(
        *[
            measure(F.when(F.col("variant") == arm, F.col("paid_after"))).alias(f"{arm}_{name}")
            for name, measure in (("users", F.count), ("mean", F.avg), ("variance", F.var_samp))
            for arm in ARMS
        ]
    )
    diff = F.col("treatment_mean") - F.col("control_mean")
    half = F.lit(Z_95) * F.sqrt(
        F.col("control_variance") / F.col("control_users") + F.col("treatment_variance") / F.col("treatment_users")
    )
    return arms.where((F.col("control_users") >= 2) & (F.col("treatment_users") >= 2)).select(
        "experiment_name",
        "control_users",
        "treatment_users",
        "control_mean",
        "treatment_mean",
        diff.alias("diff"),
        (diff - half).alias("ci_low"),
        (diff + half).alias("ci_high"),
    )


def adjusted_revenue_effect(assignments: DataFrame, transactions: DataFrame, events: DataFrame) -> DataFrame:
    """The revenue effect of each experiment, allowing for what its users paid and did before they were enrolled.

    Revenue is fitted by least squares on the arm, earlier payments and earlier
    events. Within the arms, deviations from the arm's mean carry the whole fit of the
    earlier payments and events, so one row of variances and covariances per arm is
    all it needs. ``variance_ratio`` compares the estimate's variance with that of
    the plain difference of means.
    """
    acts = events.select("user_id", F.col("event_timestamp").alias("at"), F.lit(1).alias("acts"))
    rows = completed_payments(transactions).unionByName(acts, allowMissingColumns=True)
    sums = around_enrolment(enrolled_units(assignments), rows, "paid", "acts")
    units = sums.select(*UNIT, F.col("paid_after").alias("y"), F.col("paid_before").alias("x1"), F.col("acts_before").alias("x2"))
    pairs = ("yy", "11", "22", "1y", "2y", "12")
    value = {"y": "y", "1": "x1", "2": "x2"}
    per_arm = [(a, F.col("variant") == a) for a in ARMS]
    sums = units.groupBy("experiment_name").agg(
        *[F.count_if(inside).alias(f"{arm}_users") for arm, inside in per_arm],
        *[F.avg(F.when(inside, F.col(v))).alias(f"{arm}_{v}") for arm, inside in per_arm for v in value.values()],
        *[
            F.covar_samp(F.when(inside, F.col(value[i])), F.when(inside, F.col(value[j]))).alias(f"{arm}_{i}{j}")
            for arm, inside in per_arm
            for i, j in pairs
        ],
    )
    sums = sums.where((F.col("control_users") >= 2) & (F.col("treatment_users") >= 2))
    # Sums of products within both arms.
    s = {p: sum((F.col(f"{arm}_{p}") * (F.col(f"{arm}_users") - 1) for arm in ARMS), F.lit(0.0)) for p in pairs}
    sums = sums.select("*", *[total.alias(f"s{p}") for p, total in s.items()])
    # What the earlier payments leave of the earlier events, next to nothing if they determine them.
    share = F.when(F.col("s11") > 0, F.col("s12") / F.col("s11")).otherwise(0.0)
    left = F.col("s22") - share * F.col("s12")
    sums = sums.withColumn("b2", F.when(left > F.lit(1e-10) * F.col("s22"), (F.col("s2y") - share * F.col("s1y")) / left).otherwise(0.0))
    sums = sums.withColumn("b1", F.when(F.col("s11") > 0, (F.col("s1y") - F.col("b2") * F.col("s12")) / F.col("s11")).otherwise(0.0))
    b1, b2 = F.col("b1"), F.col("b2")

    def gap(v: str) -> Column:
        return F.col(f"treatment_{v}") - F.col(f"control_{v}")

    def variance(arm: str) -> Column:
        yy, v11, v22, v1y, v2y, v12 = (F.col(f"{arm}_{p}") for p in pairs)
        return (yy + b1 * b1 * v11 + b2 * b2 * v22 - 2 * b1 * v1y - 2 * b2 * v2y + 2 * b1 * b2 * v12) / F.col(f"{arm}_users")

    plain = sum((F.col(f"{arm}_yy") / F.col(f"{arm}_users") for arm in ARMS), F.lit(0.0))
    fitted = sums.select(
        "experiment_name",
        "control_users",
        "treatment_users",
        (gap("y") - b1 * gap("x1") - b2 * gap("x2")).alias("diff"),
        F.greatest(variance("control") + variance("treatment"), F.lit(0.0)).alias("se2"),
        plain.alias("plain"),
    )
    half = F.lit(Z_95) * F.sqrt("se2")
    return fitted.select(
        "experiment_name",
        "control_users",
        "treatment_users",
        "diff",
        (F.col("diff") - half).alias("ci_low"),
        (F.col("diff") + half).alias("ci_high"),
        F.when(F.col("plain") > 0, F.col("se2") / F.col("plain")).alias("variance_ratio"),
    )


def experiment_anytime_test(
    assignments: DataFrame, events: DataFrame, goal: str = "checkout_complete", days: int = 7, spread: float = 0.0004, alpha: float = 0.05
) -> DataFrame:
    """Per experiment and day, the difference in users who reached the goal, with an interval that holds on all days at once.

    A unit counts from ``days`` days after its enrolment on, as having reached the goal
    in that time or not. The interval is that of a normal mixture of effects with
    variance ``spread`` (Robbins, "Statistical methods related to the law of the
    iterated logarithm", 1970): whatever day it is read on, and however often, it
    leaves out the true difference in at most ``alpha`` of all experiments. ``signal``
    says that the interval has left out 0 by that day.
    """
    week = F.expr(f"INTERVAL {days} DAYS")
    latest = events.agg(F.max("event_timestamp")).scalar()
    units = enrolled_units(assignments).withColumn("enters_at", F.col("enrolled_at") + week).where(F.col("enters_at") <= latest)
    # Of a user's day, the first and the last time are enough to tell whether one falls into a unit's days.
    at = F.col("event_timestamp")
    reached = events.where((F.col("event_name") == goal) & at.isNotNull()).groupBy("user_id", at.cast("date")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    inside = units.join(reached, "user_id").where((F.col("last") >= F.col("enrolled_at")) & (F.col("first") < F.col("enters_at")))
    every = units.select(*UNIT, "enters_at", F.lit(0).alias("y")).unionByName(inside.select(*UNIT, "enters_at", F.lit(1).alias("y")))
    every = every.groupBy(*UNIT).agg(F.min("enters_at").cast("date").alias("day"), F.max("y").alias("y"))

    so_far = Window.partitionBy("experiment_name").orderBy("day")
    daily = every.groupBy("experiment_name", "day").agg(
        *[F.count_if(F.col("variant") == arm).alias(f"{arm}_users") for arm in ARMS],
        *[F.count_if((F.col("variant") == arm) & (F.col("y") == 1)).alias(f"{arm}_reached") for arm in ARMS],
    )
    running = daily.select("experiment_name", "day", *[F.sum(c).over(so_far).alias(c) for c in daily.columns[2:]])
    rate = {arm: F.try_divide(F.col(f"{arm}_reached"), F.col(f"{arm}_users")) for arm in ARMS}
    v = sum((rate[arm] * (1 - rate[arm]) / F.nullif(F.col(f"{arm}_users") - 1, F.lit(0)) for arm in ARMS), F.lit(0.0))
    enough = F.least("control_users", "treatment_users") >= 100
    running = running.withColumn("diff", rate["treatment"] - rate["control"]).withColumn("v", F.when(enough & (v > 0), v))
    wide = F.col("v") + spread
    half = F.sqrt(F.col("v") * wide / spread * F.log(wide / (alpha**2 * F.col("v"))))
    running = running.withColumn("ci_low", F.col("diff") - half).withColumn("ci_high", F.col("diff") + half)
    excluded = F.coalesce((F.col("ci_low") > 0) | (F.col("ci_high") < 0), F.lit(False))
    columns = ["experiment_name", "day", "control_users", "treatment_users", "diff", "ci_low", "ci_high"]
    return running.select(*columns, F.max(excluded).over(so_far).alias("signal"))
