"""Purchase propensity: score each new user's chance of paying after their first week.

Features come only from what is known at the end of the user's first week
(sign-up attributes and events before the cutoff); the label is a completed
payment at or after the cutoff. A logistic regression from Spark ML is fitted
on the users outside the hold-out set and scores everyone, so training and
scoring are distributed like any other stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS

FIRST_WEEK_DAYS = 7


def propensity_features(users: DataFrame, events: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per user with a sign-up date: first-week features, label and hold-out flag."""
    population = (
        users.where(F.col("signup_date").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("signup_date").alias("signup_date"),
            F.min("plan_type").alias("plan_type"),
            F.min("country").alias("country"),
        )
        .withColumn("cutoff", F.date_add("signup_date", FIRST_WEEK_DAYS))
    )
    # The cutoff is a midnight, so whole days fall on one side of it: events are counted per day before the join.
    daily = (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy("user_id", F.col("event_timestamp").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), *[F.count_if(F.col("event_name") == s).alias(s) for s in FUNNEL_STEPS])
    )
    behaviour = (
        daily.join(population.select("user_id", "cutoff"), "user_id", "inner")
        .where(F.col("day") < F.col("cutoff"))
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("first_week_events"),
            F.count(F.lit(1)).alias("first_week_active_days"),
            *[F.sum(s).alias(f"first_week_{s}") for s in FUNNEL_STEPS],
        )
    )
    last_payments = (
        transactions.where(F.col("status") == "completed")
        .groupBy("user_id")
        .agg(F.max("transaction_timestamp").alias("last_paid_at"))
    )
    numeric = ["first_week_events", "first_week_active_days", *[f"first_week_{s}" for s in FUNNEL_STEPS]]
    out = population.join(behaviour, "user_id", "left").join(last_payments, "user_id", "left")
    return out.select(
        "user_id",
        F.col("user_id").endswith("0").alias("in_test"),
        F.coalesce(F.col("last_paid_at") >= F.col("cutoff"), F.lit(False)).cast("int").alias("label"),
        F.coalesce("plan_type", F.lit("unknown")).alias("plan_type"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in numeric],
    )


def purchase_propensity(rows: DataFrame) -> DataFrame:
    """``(user_id, in_test, label, score)`` with ``score`` the fitted probability of paying.

    ``rows`` are those of ``propensity_features``. Fitting reads them many times, so store them first.
    """
    numeric = [c for c in rows.columns if c.startswith("first_week_")]
    stages = [
        StringIndexer(inputCols=["plan_type", "country"], outputCols=["_plan_i", "_country_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_plan_i", "_country_i"], outputCols=["_plan_v", "_country_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "_plan_v", "_country_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    training = rows.where(~F.col("in_test"))
    model = Pipeline(stages=stages).fit(training)
    scored = model.transform(rows)
    return scored.select(
        "user_id",
        "in_test",
        "label",
        vector_to_array("probability")[1].alias("score"),
    )
