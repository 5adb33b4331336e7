"""Lifetime value and revenue.

Payments are aggregated per user before they meet the users table (one row
per paying user crosses the join, not one per payment). Sums stay in exact
decimal; means are the decimal total as a double over a row count, rounded to
cents half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import round_half_up, week_start


def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(38,2)")


def completed_totals(transactions: DataFrame, status: str = "completed") -> DataFrame:
    """Per user with a completed payment: ``ltv`` (sum, null amounts add nothing) and the count
    of completed rows (null amounts included)."""
    return (
        transactions.where((F.col("status") == status) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("amount").cast("decimal(38,2)").alias("ltv"),
            F.count(F.lit(1)).alias("completed_transaction_count"),
        )
    )


def user_ltv(cohorts: DataFrame, transactions: DataFrame, status: str = "completed") -> DataFrame:
    """One row per signup cohort row: completed revenue and count, zero when none."""
    return finish_user_ltv(cohorts, completed_totals(transactions, status))


def finish_user_ltv(cohorts: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach per-user totals to every cohort row; users without totals get zeros."""
    return cohorts.join(totals, "user_id", "left").select(
        "user_id",
        "cohort_week",
        F.coalesce(F.col("ltv"), zero_money()).cast("decimal(38,2)").alias("ltv"),
        F.coalesce(F.col("completed_transaction_count"), F.lit(0)).cast("long").alias(
            "completed_transaction_count"
        ),
    )


def _mean_money(total: F.Column, rows: F.Column) -> F.Column:
    return round_half_up(F.try_divide(total.cast("double"), rows.cast("double")), 2)


def cohort_ltv(user_ltv_rows: DataFrame) -> DataFrame:
    """Per cohort week (null included): distinct users, mean LTV per row, total LTV."""
    return user_ltv_rows.groupBy("cohort_week").agg(
        F.count_distinct("user_id").alias("cohort_size"),
        _mean_money(F.sum("ltv"), F.count(F.lit(1))).alias("avg_ltv_per_user"),
        F.sum("ltv").cast("decimal(38,2)").alias("total_cohort_ltv"),
    )


def ltv_by_country(users: DataFrame, user_ltv_rows: DataFrame) -> DataFrame:
    """LTV per cleaned country: each users row contributes its user's LTV once."""
    per_user = user_ltv_rows.groupBy("user_id").agg(F.max("ltv").alias("ltv"))
    rows = users.select("user_id", "country").join(per_user, "user_id", "left")
    return rows.groupBy("country").agg(
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("ltv"), zero_money()).cast("decimal(38,2)").alias("total_ltv"),
        _mean_money(F.coalesce(F.sum("ltv"), zero_money()), F.count(F.lit(1))).alias("avg_ltv_per_user"),
    )


def ltv_by_group(groups: DataFrame, user_ltv_rows: DataFrame, group_col: str) -> DataFrame:
    """LTV per group value over distinct (user, group) pairs and one LTV row per user."""
    per_user = user_ltv_rows.groupBy("user_id").agg(
        F.max("ltv").alias("ltv"), F.max("completed_transaction_count").alias("n")
    )
    pairs = groups.select("user_id", group_col).distinct().join(per_user, "user_id", "inner")
    return pairs.groupBy(group_col).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("n") > 0, F.col("user_id"))).alias("paying_users"),
        F.sum("ltv").cast("decimal(38,2)").alias("total_ltv"),
        _mean_money(F.sum("ltv"), F.count_distinct("user_id")).alias("avg_ltv"),
    )


def first_cohorts(users: DataFrame) -> DataFrame:
    """One row per distinct user: smallest non-null signup date and its Monday week."""
    return (
        users.groupBy("user_id")
        .agg(F.min("signup_date").alias("signup_date"))
        .withColumn("cohort_week", week_start("signup_date"))
    )


def cohort_revenue_curves(users: DataFrame, transactions: DataFrame, status: str = "completed") -> DataFrame:
    """Completed revenue per (cohort_week, weeks_since_signup) with the cohort's running total."""
    cohorts = first_cohorts(users).where(F.col("cohort_week").isNotNull()).select("user_id", "cohort_week")
    paid = transactions.where(
        (F.col("status") == status)
        & F.col("transaction_timestamp").isNotNull()
        & F.col("user_id").isNotNull()
    ).select("user_id", "transaction_timestamp", "amount")
    rows = paid.join(cohorts, "user_id", "inner").withColumn(
        "weeks_since_signup",
        F.floor(F.datediff(week_start("transaction_timestamp"), F.col("cohort_week")) / F.lit(7)).cast("int"),
    )
    weekly = rows.groupBy("cohort_week", "weeks_since_signup").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("amount"), zero_money()).cast("decimal(38,2)").alias("revenue"),
    )
    running = Window.partitionBy("cohort_week").orderBy("weeks_since_signup").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast("decimal(38,2)"))


def ltv_curves_by_variant(
    users: DataFrame, transactions: DataFrame, arms: DataFrame, status: str = "completed"
) -> DataFrame:
    """Cumulative completed revenue per assigned user, by weeks since sign-up, per variant.

    ``arms`` holds (user_id, variant) pairs. An arm's users are its distinct users
    with a signup week; each (variant, week) row gives that week's buyers,
    purchases and revenue, the running revenue total and that total over the arm's
    users. Weeks run from the arm's earliest to its latest purchase week, so a
    week without purchases still carries the running total. Payments are summed
    per (user, week) before they meet the arms, so a heavy buyer adds one row per
    active week to the join, not one per payment.
    """
    cohorts = first_cohorts(users).where(F.col("cohort_week").isNotNull()).select("user_id", "cohort_week")
    members = arms.select("user_id", "variant").distinct().join(cohorts, "user_id", "inner")
    arm_sizes = members.groupBy("variant").agg(F.count(F.lit(1)).alias("arm_users"))
    per_user_week = (
        transactions.where(
            (F.col("status") == status)
            & F.col("transaction_timestamp").isNotNull()
            & F.col("user_id").isNotNull()
        )
        .groupBy("user_id", week_start("transaction_timestamp").alias("purchase_week"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )
    rows = per_user_week.join(members, "user_id", "inner").withColumn(
        "weeks_since_signup", F.floor(F.datediff("purchase_week", "cohort_week") / F.lit(7)).cast("int")
    )
    # Rows are unique per (user, variant, week) here, so a row count is a count of buyers.
    weekly = rows.groupBy("variant", "weeks_since_signup").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(38,2)").alias("revenue"),
    )
    grid = weekly.groupBy("variant").agg(
        F.explode(F.sequence(F.min("weeks_since_signup"), F.max("weeks_since_signup"))).alias("weeks_since_signup")
    )
    curve = (
        grid.join(arm_sizes, "variant", "inner")
        .join(weekly, ["variant", "weeks_since_signup"], "left")
        .select(
            "variant",
            "weeks_since_signup",
            "arm_users",
            F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
            F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
            F.coalesce(F.col("revenue"), zero_money()).alias("revenue"),
        )
    )
    running = Window.partitionBy("variant").orderBy("weeks_since_signup").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = F.sum("revenue").over(running).cast("decimal(38,2)")
    return curve.withColumn("cumulative_revenue", cumulative).withColumn(
        "cumulative_revenue_per_user",
        round_half_up(F.col("cumulative_revenue").cast("double") / F.col("arm_users").cast("double"), 2),
    )


def time_to_first_purchase(users: DataFrame, transactions: DataFrame, status: str = "completed") -> DataFrame:
    """Per distinct user: signup date, first completed payment time and the days between."""
    firsts = (
        transactions.where((F.col("status") == status) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("transaction_timestamp").alias("first_purchase_at"))
    )
    people = users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
    return people.join(firsts, "user_id", "left").select(
        "user_id",
        "signup_date",
        "first_purchase_at",
        F.datediff(F.col("first_purchase_at").cast("date"), F.col("signup_date")).cast("int").alias(
            "days_to_first_purchase"
        ),
    )


def first_payment_curve(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per sign-up week and day since sign-up, the estimated share of users who have paid by then.

    Users who have not paid yet count until the last day on which payments were
    observed, and then leave the estimate instead of counting as never paying
    (Kaplan and Meier, "Nonparametric estimation from incomplete observations",
    1958). Only days with a first payment have a row.
    """
    last_day = transactions.agg(F.max(F.col("transaction_timestamp").cast("date"))).scalar()
    people = time_to_first_purchase(users, transactions).where(F.col("signup_date").isNotNull())
    paid_on = F.col("days_to_first_purchase")
    day = F.when(paid_on.isNotNull(), F.greatest(paid_on, F.lit(0))).otherwise(F.datediff(last_day, F.col("signup_date")))
    daily = (
        people.select(week_start("signup_date").alias("cohort_week"), day.alias("day"), paid_on.isNotNull().alias("paid"))
        .where(F.col("day") >= 0)
        .groupBy("cohort_week", "day")
        .agg(F.count("*").alias("users"), F.count_if("paid").alias("first_payments"))
    )
    # One row per week and day is left.
    from_day_on = Window.partitionBy("cohort_week").orderBy(F.desc("day"))
    until_day = Window.partitionBy("cohort_week").orderBy("day")
    curve = daily.withColumn("at_risk", F.sum("users").over(from_day_on)).where(F.col("first_payments") > 0)
    still_unpaid = F.product(1 - F.col("first_payments") / F.col("at_risk")).over(until_day)
    return curve.select("cohort_week", "day", "at_risk", "first_payments", (1 - still_unpaid).alias("paid_share"))


def weekly_revenue(transactions: DataFrame) -> DataFrame:
    """Per (Monday week, cleaned status): rows, exact amount total, negative rows, distinct users."""
    return (
        transactions.withColumn("week_start", week_start("transaction_timestamp"))
        .groupBy("week_start", "status")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast("decimal(38,2)").alias("amount_total"),
            F.count(F.when(F.col("amount") < 0, 1)).alias("negative_amounts"),
            F.count_distinct("user_id").alias("users"),
        )
    )
