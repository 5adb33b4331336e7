"""Metrics by country, plan and experiment variant, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("country", "plan_type", "variant")


def metrics_cube(users: DataFrame, arms: DataFrame, completions: DataFrame, totals: DataFrame) -> DataFrame:
    """Users, sessions, completed sessions and revenue for every subset of the dimensions.

    ``grouped_by`` names the subset; columns outside it are null, and a null inside
    it is a group of its own. A user may hold several countries, plans or variants,
    but counts once per group: rows are first reduced to one per user and group.
    ``arms`` holds distinct (user_id, variant) pairs, ``completions`` and ``totals``
    one row per user.
    """
    measures = {"total_sessions": "sessions", "completed_sessions": "completed_sessions", "ltv": "revenue"}
    people = (
        users.select("user_id", "country", "plan_type")
        .distinct()
        .join(arms, "user_id", "left")
        .join(completions, "user_id", "left")
        .join(totals, "user_id", "left")
    )
    subsets = [subset for size in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, size)]
    per_user = people.groupingSets([["user_id", *subset] for subset in subsets], "user_id", *DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("grouped_by"),
        *[F.max(source).alias(name) for source, name in measures.items()],
    )
    return (
        per_user.groupBy("grouped_by", *DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("users"), *[F.sum(name).alias(name) for name in measures.values()])
        .select(
            "grouped_by",
            *DIMENSIONS,
            "users",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("completed_sessions", F.lit(0)).cast("long").alias("completed_sessions"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
    )
