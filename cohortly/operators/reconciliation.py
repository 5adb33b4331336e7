"""Do the event log and the payments tell the same story about purchases?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_checkouts(events: DataFrame, transactions: DataFrame, goal: str = "checkout_complete") -> DataFrame:
    """One row per (user, moment) with a completed checkout or a payment, and its outcome.

    A checkout should have one payment by the same user at the same microsecond.
    Copies of a payment count once, with their largest amount. Both sides are
    stacked and grouped, so rows without a user or a time are kept and meet too.
    """
    checkouts = events.where(F.col("event_name") == goal).select(
        "user_id", F.col("event_timestamp").alias("purchased_at"), F.lit(True).alias("is_checkout")
    )
    payments = transactions.groupBy(
        "user_id", F.col("transaction_timestamp").alias("purchased_at"), "transaction_id"
    ).agg(F.max("amount").alias("amount"))
    purchases = (
        checkouts.unionByName(payments, allowMissingColumns=True)
        .groupBy("user_id", "purchased_at")
        .agg(
            F.coalesce(F.max("is_checkout"), F.lit(False)).alias("has_checkout"),
            F.count("transaction_id").alias("payments"),
            F.sum("amount").cast("decimal(38,2)").alias("amount"),
        )
    )
    outcome = (
        F.when(F.col("user_id").isNull() | F.col("purchased_at").isNull(), "unkeyed")
        .when(~F.col("has_checkout"), "missing_checkout")
        .when(F.col("payments") == 0, "missing_payment")
        .when(F.col("payments") > 1, "repeated_payment")
        .otherwise("matched")
    )
    return purchases.withColumn("outcome", outcome)
