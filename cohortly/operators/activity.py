"""User activity: daily and weekly actives, arrival lateness, user profiles and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS, ntz_micros, trim_spaces

LATE_AFTER_MICROS = 3_600_000_000


def _without_gaps(counts: DataFrame, date: str, active: str, step_days: int = 1) -> DataFrame:
    """Repeat each row for the dates up to the next one, as ``_date``, ending at the last date with ``active`` > 0.

    ``counts`` has one row per date, so its windows over all rows are bounded by the calendar.
    """
    spans = counts.select(
        "*",
        F.lead(date).over(Window.orderBy(date)).alias("_next"),
        F.max(F.when(F.col(active) > 0, F.col(date))).over(Window.partitionBy()).alias("_last"),
    )
    until = F.least(F.date_sub("_next", 1), F.col("_last"))
    return spans.where(F.col(date) <= F.col("_last")).select(
        "*", F.explode(F.sequence(F.col(date), until, F.make_dt_interval(F.lit(step_days)))).alias("_date")
    )


def daily_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per day between the first and last active day: distinct users that day (``dau``),
    distinct users over that day and the ``window_days - 1`` before (``wau``) and event rows.

    The trailing window is exact: a user enters it on an active day and leaves it
    ``window_days`` later, or on their next active day, when they enter again. A
    running sum of entries less exits is the number of users inside.
    """
    active = (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy("user_id", F.col("event_timestamp").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    moves = active.select("day", "events", F.least(F.date_add("day", window_days), next_day).alias("exit")).select(
        F.inline(
            F.array(
                F.struct(F.col("day"), F.lit(1).alias("users"), F.col("events"), F.lit(1).alias("change")),
                F.struct(F.col("exit").alias("day"), F.lit(0).alias("users"), F.lit(0).cast("long").alias("events"), F.lit(-1).alias("change")),
            )
        )
    )
    daily = (
        moves.groupBy("day")
        .agg(F.sum("users").alias("users"), F.sum("events").alias("events"), F.sum("change").alias("change"))
        .withColumn("inside", F.sum("change").over(Window.orderBy("day")))
    )
    same_day = F.col("_date") == F.col("day")
    return _without_gaps(daily, "day", "users").select(
        F.col("_date").alias("activity_date"),
        F.when(same_day, F.col("users")).otherwise(0).cast("long").alias("dau"),
        F.col("inside").cast("long").alias("wau"),
        F.when(same_day, F.col("events")).otherwise(0).cast("long").alias("events"),
    )


def late_arrival_report(raw_events: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Per arrival date: rows, rows without event time, late rows, the largest delay in whole
    seconds (truncated) and rows timed after their arrival."""
    delay = ntz_micros("received_at") - ntz_micros("event_timestamp")
    rows = raw_events.select(
        F.col("received_at").cast("date").alias("arrival_date"),
        F.col("event_timestamp"),
        F.col("received_at"),
        delay.alias("_delay"),
    )
    out = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_timestamp").isNull()).alias("null_event_time"),
        F.count_if(F.col("_delay") > F.lit(late_after_micros)).alias("late_rows"),
        F.max("_delay").alias("_max_delay"),
        F.count_if(F.col("event_timestamp") > F.col("received_at")).alias("future_rows"),
    )
    return out.select(
        "arrival_date",
        "rows",
        "null_event_time",
        "late_rows",
        F.expr("_max_delay div 1000000").cast("long").alias("max_delay_seconds"),
        "future_rows",
    )


def user_activity_profile(
    users: DataFrame,
    summary: DataFrame,
    transactions: DataFrame,
    assignments: DataFrame,
    experiment: str = "checkout_flow_b",
) -> DataFrame:
    """One wide row per distinct known user: signup, first and last seen, sessions,
    completed sessions, completed amount and variant in the main experiment.

    Each input is aggregated to one row per user before the joins, so every join
    is one-to-one on user_id.
    """
    people = users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
    visits = summary.groupBy("user_id").agg(
        F.min("started_at").alias("first_seen"),
        F.max("ended_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("completed").cast("long").alias("completed_sessions"),
    )
    paid = (
        transactions.where((F.col("status") == "completed") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("completed_amount"))
    )
    arms = (
        assignments.where(F.col("experiment_name") == experiment)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("variant")).alias("_variants"))
        .select(
            "user_id",
            F.when(F.size("_variants") > 1, F.lit("both"))
            .otherwise(F.element_at("_variants", 1))
            .alias("checkout_variant"),
        )
    )
    return (
        people.join(visits, "user_id", "left")
        .join(paid, "user_id", "left")
        .join(arms, "user_id", "left")
        .select(
            "user_id",
            "signup_date",
            "first_seen",
            "last_seen",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("completed_sessions", F.lit(0)).cast("long").alias("completed_sessions"),
            F.coalesce("completed_amount", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias(
                "completed_amount"
            ),
            "checkout_variant",
        )
    )


# Segment labels, from most to least valuable; the first rule a user meets wins.
SEGMENTS = (
    ("repeat_buyer", "two or more completed payments"),
    ("buyer", "one completed payment"),
    ("checkout_abandoner", "started checkout in some session but never paid"),
    ("cart_abandoner", "added to cart but never started checkout"),
    ("engaged_browser", "two or more sessions, no cart"),
    ("one_time_visitor", "a single session, no cart"),
    ("dormant_subscriber", "no sessions, on a plan other than free"),
    ("inactive", "no sessions"),
)


def user_segments(users: DataFrame, sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Behaviour segment per distinct known user, with the features the rules read.

    Features: sessions, deepest funnel step reached in any session (0 to 5),
    completed payments and their amount, and the user's plan (of several, the
    first in text order).
    """
    depth_expr = F.greatest(
        *[F.when(F.col("event_name") == s, F.lit(i + 1)).otherwise(F.lit(0)) for i, s in enumerate(FUNNEL_STEPS)]
    )
    per_user_events = sessions.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.max(depth_expr).alias("max_funnel_depth"),
    )
    paid = (
        transactions.where((F.col("status") == "completed") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("completed_payments"),
            F.sum("amount").cast("decimal(38,2)").alias("completed_amount"),
        )
    )
    people = users.groupBy("user_id").agg(F.min("plan_type").alias("plan_type"))
    rows = (
        people.join(per_user_events, "user_id", "left")
        .join(paid, "user_id", "left")
        .select(
            "user_id",
            "plan_type",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("max_funnel_depth", F.lit(0)).cast("int").alias("max_funnel_depth"),
            F.coalesce("completed_payments", F.lit(0)).cast("long").alias("completed_payments"),
            F.coalesce("completed_amount", F.lit(0).cast("decimal(38,2)")).alias("completed_amount"),
        )
    )
    segment = (
        F.when(F.col("completed_payments") >= 2, "repeat_buyer")
        .when(F.col("completed_payments") == 1, "buyer")
        .when(F.col("max_funnel_depth") >= 4, "checkout_abandoner")
        .when(F.col("max_funnel_depth") == 3, "cart_abandoner")
        .when(F.col("sessions") >= 2, "engaged_browser")
        .when(F.col("sessions") == 1, "one_time_visitor")
        .when(trim_spaces("plan_type") != "free", "dormant_subscriber")
        .otherwise("inactive")
    )
    return rows.withColumn("segment", segment).select(
        "user_id",
        "segment",
        "plan_type",
        "sessions",
        "max_funnel_depth",
        "completed_payments",
        "completed_amount",
    )


def weekly_growth_accounting(activity: DataFrame) -> DataFrame:
    """Per week from the first to the last active one: active users, split into new, retained
    (active the week before) and returning ones, and the users who lapsed since the week before.

    ``activity`` holds distinct (user_id, activity_week) rows. Each row looks only at
    the same user's rows before and after it.
    """
    by_user = Window.partitionBy("user_id").orderBy("activity_week")
    week, week_after = F.col("activity_week"), F.date_add("activity_week", 7)
    before, after = F.lag("activity_week").over(by_user), F.lead("activity_week").over(by_user)
    arrival = (
        F.when(before.isNull(), "new").when(before == F.date_sub("activity_week", 7), "retained").otherwise("returning")
    )
    departure = F.when(after.isNull() | (after > week_after), "lapsed")
    moves = activity.where(week.isNotNull()).select(week, arrival.alias("arrival"), departure.alias("departure")).select(
        F.inline(
            F.array(
                F.struct(week.alias("week"), F.col("arrival").alias("move")),
                F.struct(week_after.alias("week"), F.col("departure").alias("move")),
            )
        )
    )
    weekly = moves.groupBy("week").agg(
        F.count_if(F.col("move") != "lapsed").alias("active_users"),
        *[F.count_if(F.col("move") == m).alias(f"{m}_users") for m in ("new", "retained", "returning", "lapsed")],
    )
    counts = [c for c in weekly.columns if c != "week"]
    return _without_gaps(weekly, "week", "active_users", step_days=7).select(
        F.col("_date").alias("week_start"),
        *[F.when(F.col("_date") == F.col("week"), F.col(c)).otherwise(0).cast("long").alias(c) for c in counts],
    )


def unusual_event_days(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, limit: float = 5.0) -> DataFrame:
    """Per funnel step and day, the tracked events, the number to be expected and how far apart they are.

    The expected number follows the level of the days around and the usual ratio of
    the weekday, so weekends and growth are not unusual. All of these are medians,
    which a few odd days do not move. ``score`` is the deviation on a logarithmic
    scale, in robust standard deviations of the step; null if nearly all days are
    as expected.
    """
    timed = events.where(F.col("event_timestamp").isNotNull()).withColumn("day", F.col("event_timestamp").cast("date"))
    step = F.when(F.col("event_name").isin(*steps), F.col("event_name"))
    counts = timed.groupBy("day", step.alias("event_name")).agg(F.count("*").alias("events"))
    # One row per day and step is left. Other events only stretch the span of days.
    spans = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = spans.select(F.explode(F.sequence("first", "last")).alias("day"), F.array(*map(F.lit, steps)).alias("names"))
    daily = days.select("day", F.explode("names").alias("event_name")).join(counts, ["day", "event_name"], "left").fillna(0, ["events"])

    whole = Window.partitionBy("event_name")
    same_weekday = Window.partitionBy("event_name", F.weekday("day"))

    def around(days: int) -> WindowSpec:
        return whole.orderBy("day").rowsBetween(-days, days)

    daily = daily.withColumn("a", F.log1p("events"))
    daily = daily.withColumn("near", F.percentile("a", F.lit(0.5)).over(around(3)))
    daily = daily.withColumn("w", F.percentile(F.col("a") - F.col("near"), F.lit(0.5)).over(same_weekday))
    daily = daily.withColumn("level", F.percentile(F.col("a") - F.col("w"), F.lit(0.5)).over(around(5)))
    daily = daily.withColumn("off", F.col("a") - F.col("w") - F.col("level"))
    usual = F.percentile(F.abs("off"), F.lit(0.5)).over(whole)
    daily = daily.withColumn("usual", usual)
    return daily.select(
        "event_name",
        "day",
        "events",
        (F.exp(F.col("level") + F.col("w")) - 1).alias("expected"),
        F.when(F.col("usual") >= 1e-9, F.col("off") / (1.4826 * F.col("usual"))).alias("score"),
    ).withColumn("unusual", F.coalesce(F.abs("score") > limit, F.lit(False)))
