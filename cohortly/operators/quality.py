"""Data checks. Each returns the offending rows; an empty result is a pass.

``quality_report`` runs every declared check on the cleaned tables and the
marts and reports one row per check. Not-null and accepted-values checks on
one relation are counted in a single aggregate pass over it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS

TRANSACTION_STATUSES = ("completed", "refunded", "failed")
VARIANTS = ("control", "treatment")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value occurring more than once, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where any of the columns is null."""
    condition = F.lit(False)
    for c in columns:
        condition = condition | F.col(c).isNull()
    return df.where(condition)


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """One row per non-null value outside ``values``, with ``n_records``; nulls pass."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row (anti-join; the parent keys are
    made distinct first so the join side is one row per key)."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def check_non_negative(df: DataFrame, column: str = "amount", key: str = "transaction_id") -> DataFrame:
    """Key and value of rows whose value is below zero; zero and null pass."""
    return df.where(F.col(column) < 0).select(key, column)


def check_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    """Steps that reached more sessions than the step before; equal counts pass."""
    order = Window.orderBy("step_order")
    with_prev = funnel.withColumn("prev_step_sessions", F.lag("sessions_reached").over(order))
    return with_prev.where(
        F.col("sessions_reached").isNotNull()
        & F.col("prev_step_sessions").isNotNull()
        & (F.col("sessions_reached") > F.col("prev_step_sessions"))
    ).select("funnel_step", "step_order", "sessions_reached", "prev_step_sessions")


def check_treatment_wins(results: DataFrame) -> DataFrame:
    """One row of both rates when treatment is not above control; a missing arm passes."""
    row = results.agg(
        F.max(F.when(F.col("variant") == "treatment", F.col("session_completion_rate_pct"))).alias(
            "treatment_rate"
        ),
        F.max(F.when(F.col("variant") == "control", F.col("session_completion_rate_pct"))).alias("control_rate"),
    )
    return row.where(
        F.col("treatment_rate").isNotNull()
        & F.col("control_rate").isNotNull()
        & (F.col("treatment_rate") <= F.col("control_rate"))
    )


@dataclass(frozen=True)
class Check:
    name: str
    kind: str
    relation: str
    column: str | None = None
    values: tuple[str, ...] = ()
    severity: str = "error"


def declared_checks() -> list[Check]:
    """The declared checks on cleaned tables and marts, in report order."""
    c = Check
    return [
        c("users.user_id.unique", "unique", "users", "user_id"),
        c("users.user_id.not_null", "not_null", "users", "user_id"),
        c("events.event_id.unique", "unique", "events", "event_id"),
        c("events.event_id.not_null", "not_null", "events", "event_id"),
        c("events.user_id.not_null", "not_null", "events", "user_id"),
        c("events.user_id.relationship", "relationship", "events", "user_id", severity="warn"),
        c("events.event_name.accepted_values", "accepted_values", "events", "event_name", FUNNEL_STEPS),
        c("transactions.transaction_id.unique", "unique", "transactions", "transaction_id"),
        c("transactions.transaction_id.not_null", "not_null", "transactions", "transaction_id"),
        c("transactions.status.accepted_values", "accepted_values", "transactions", "status", TRANSACTION_STATUSES),
        c("assignments.user_id.unique", "unique", "assignments", "user_id"),
        c("assignments.user_id.not_null", "not_null", "assignments", "user_id"),
        c("assignments.variant.accepted_values", "accepted_values", "assignments", "variant", VARIANTS),
        c("funnel.funnel_step.unique", "unique", "funnel", "funnel_step"),
        c("funnel.funnel_step.not_null", "not_null", "funnel", "funnel_step"),
        c("funnel.funnel_step.accepted_values", "accepted_values", "funnel", "funnel_step", FUNNEL_STEPS),
        c("funnel.sessions_reached.not_null", "not_null", "funnel", "sessions_reached"),
        c("retention.retention_pct.not_null", "not_null", "retention", "retention_pct"),
        c("user_ltv.user_id.unique", "unique", "user_ltv", "user_id"),
        c("user_ltv.user_id.not_null", "not_null", "user_ltv", "user_id"),
        c("user_ltv.ltv.not_null", "not_null", "user_ltv", "ltv"),
        c("cohort_ltv.cohort_week.unique", "unique", "cohort_ltv", "cohort_week"),
        c("cohort_ltv.cohort_week.not_null", "not_null", "cohort_ltv", "cohort_week"),
        c("cohort_ltv.avg_ltv_per_user.not_null", "not_null", "cohort_ltv", "avg_ltv_per_user"),
        c("experiment_results.variant.unique", "unique", "experiment_results", "variant"),
        c("experiment_results.variant.not_null", "not_null", "experiment_results", "variant"),
        c("experiment_results.variant.accepted_values", "accepted_values", "experiment_results", "variant", VARIANTS),
        c(
            "experiment_results.session_completion_rate_pct.not_null",
            "not_null",
            "experiment_results",
            "session_completion_rate_pct",
        ),
        c("negative_amounts", "negative_amounts", "transactions"),
        c("funnel_monotonic", "funnel_monotonic", "funnel"),
        c("treatment_wins", "treatment_wins", "experiment_results"),
    ]


def quality_report(relations: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """One row per check: ``check_name``, ``failures``, ``severity``, ``status``.

    Every check runs whatever the others return. Not-null and accepted-values
    checks on one relation are counted together in a single aggregate over it
    (failures of an accepted-values check are distinct offending values);
    uniqueness, the relationship and the data checks are one aggregate each.
    The counts are unioned, so nothing is collected to build the report.
    """
    checks = checks or declared_checks()
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in ("not_null", "accepted_values"):
            by_relation.setdefault(check.relation, []).append(check)
    for relation, group in by_relation.items():
        measures = []
        for i, c in enumerate(group):
            column = F.col(c.column)
            if c.kind == "not_null":
                measures.append(F.count_if(column.isNull()).alias(f"_{i}"))
            else:
                offending = F.when(column.isNotNull() & ~column.isin(*c.values), column)
                measures.append(F.count_distinct(offending).alias(f"_{i}"))
        counts = relations[relation].agg(*measures)
        stacked = F.array(
            *[F.struct(F.lit(c.name).alias("check_name"), F.col(f"_{i}").cast("long").alias("failures")) for i, c in enumerate(group)]
        )
        parts.append(counts.select(F.inline(stacked)))
    for check in checks:
        if check.kind in ("not_null", "accepted_values"):
            continue
        rel = relations[check.relation]
        if check.kind == "unique":
            failing = check_unique(rel, check.column)
        elif check.kind == "relationship":
            failing = check_relationship(rel, check.column, relations["users"], "user_id")
        elif check.kind == "negative_amounts":
            failing = check_non_negative(rel)
        elif check.kind == "funnel_monotonic":
            failing = check_funnel_monotonic(rel)
        elif check.kind == "treatment_wins":
            failing = check_treatment_wins(rel)
        else:
            raise ValueError(f"unknown check kind {check.kind}")
        parts.append(
            failing.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(check.name).alias("check_name"), "failures"
            )
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    severities = counts.sparkSession.createDataFrame(
        [(c.name, c.severity, i) for i, c in enumerate(checks)], "check_name string, severity string, _pos int"
    )
    # The check list is fixed and small (one row per declared check).
    report = counts.join(F.broadcast(severities), "check_name", "inner")
    return report.select(
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        "severity",
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
        .alias("status"),
        "_pos",
    ).orderBy("_pos").drop("_pos")
