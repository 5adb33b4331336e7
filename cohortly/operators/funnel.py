"""Funnel metrics over sessionized events.

The unordered funnel counts sessions containing each step anywhere, as the
dashboard does; ``ordered_funnel`` additionally requires the steps to happen in
time order. Flags are built in one conditional aggregate per session (map-side
combined), and the per-step totals are unpivoted once, never re-scanned per step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortly.functions.expressions import FUNNEL_STEPS, minute_index, ntz_micros, percent, round_half_up, seconds_between


def step_columns(steps: tuple[str, ...] = FUNNEL_STEPS) -> list[str]:
    return [f"reached_{s}" for s in steps]


def _flag_aggregates(steps: tuple[str, ...]) -> list:
    return [
        F.max(F.when(F.col("event_name") == s, 1).otherwise(0)).cast("int").alias(f"reached_{s}")
        for s in steps
    ]


def session_step_flags(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """One row per session_id with a 0/1 ``reached_<step>`` column per step; order ignored.

    Grouping is on (user_id, session_id): the session id already determines the
    user, and keeping the user in the key lets the aggregate reuse a partitioning
    by user from the sessionization.
    """
    return (
        sessions.groupBy("user_id", "session_id")
        .agg(*_flag_aggregates(steps))
        .select("session_id", *step_columns(steps))
    )


def _unpivot_totals(totals: DataFrame, steps: tuple[str, ...], value: str, ids: list[str]) -> DataFrame:
    """Turn one ``reached_<step>`` column per step into one row per (ids, step)."""
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("funnel_step"),
                F.lit(i + 1).alias("step_order"),
                F.col(f"reached_{s}").cast("long").alias(value),
            )
            for i, s in enumerate(steps)
        ]
    )
    return totals.select(*ids, F.inline(rows))


def funnel_conversion(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Five rows: sessions that contain each step. Empty input gives null counts."""
    flags = session_step_flags(sessions, steps)
    totals = flags.agg(*[F.sum(c).alias(c) for c in step_columns(steps)])
    return _unpivot_totals(totals, steps, "sessions_reached", [])


def funnel_by_group(
    sessions: DataFrame,
    groups: DataFrame,
    group_col: str,
    steps: tuple[str, ...] = FUNNEL_STEPS,
) -> DataFrame:
    """Funnel counts per group, where ``groups`` maps user_id to one or more group values.

    A session counts once in every distinct group its user holds; a group without
    sessions has zeros. The mapping is
    made distinct before the join, so a user listed twice in one group is not
    double-counted; sessions are reduced to one flag row first, so the join moves
    one row per session rather than one per event.
    """
    flags = sessions.groupBy("user_id", "session_id").agg(*_flag_aggregates(steps))
    membership = groups.select("user_id", group_col).distinct()
    joined = membership.join(flags, "user_id", "left")
    totals = joined.groupBy(group_col).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in step_columns(steps)])
    return _unpivot_totals(totals, steps, "sessions_reached", [group_col])


def ordered_funnel(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Funnel that counts step k only when reached at or after the time step k-1 was reached.

    A session reaches the first k steps if they occur in it in this order; events of
    one time count in the order of the steps. Each hour of a session is reduced to the
    number of steps reached after it for every number reached before it, and the hours
    are then chained. An hour of a session is so the largest unit of work, and no events are joined.
    """
    keys, base = ["user_id", "session_id"], len(steps) + 1
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event_name"))
    at = F.col("event_timestamp")
    timed = sessions.where(at.isNotNull() & F.col("event_name").isin(*steps))
    # One number per event sorts by time, then step.
    numbered = timed.select(*keys, F.floor(minute_index(at) / 60).alias("hour"), (ntz_micros(at) * base + step).alias("event"))
    hours = numbered.groupBy(*keys, "hour").agg(F.sort_array(F.collect_list("event")).alias("events"))

    def advance(reached: F.Column, event: F.Column) -> F.Column:
        return F.transform(reached, lambda n: F.when(n + 1 == F.pmod(event, F.lit(base)), n + 1).otherwise(n))

    unmoved = F.array(*[F.lit(n).cast("long") for n in range(base)])
    hours = hours.select(*keys, F.struct("hour", F.aggregate("events", unmoved, advance).alias("reached")).alias("hour"))
    chained = F.aggregate(F.sort_array("hours"), F.lit(0).cast("long"), lambda n, hour: F.get(hour["reached"], n.cast("int")))
    reached = hours.groupBy(*keys).agg(F.collect_list("hour").alias("hours")).select(chained.alias("n"))
    totals = reached.agg(*[F.count_if(F.col("n") > i).alias(c) for i, c in enumerate(step_columns(steps))])
    totals = totals.withColumn("_first", F.col(step_columns(steps)[0]))
    long = _unpivot_totals(totals, steps, "sessions_reached", ["_first"])
    return long.select(
        "funnel_step",
        "step_order",
        "sessions_reached",
        round_half_up(percent(F.col("sessions_reached"), F.col("_first")), 1).alias("pct_of_first"),
    )


def step_transition_times(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per consecutive step pair: sessions holding both, and mean and max delay in seconds
    between the earliest times of the two steps; negative delays are left out."""
    timed = sessions.where(F.col("event_timestamp").isNotNull())
    firsts = timed.groupBy("user_id", "session_id").agg(
        *[F.min(F.when(F.col("event_name") == s, F.col("event_timestamp"))).alias(f"_t{i}") for i, s in enumerate(steps)]
    )
    pairs = [
        F.struct(
            F.lit(steps[i]).alias("from_step"),
            F.lit(steps[i + 1]).alias("to_step"),
            F.lit(i + 1).alias("step_order"),
            seconds_between(F.col(f"_t{i}"), F.col(f"_t{i + 1}")).alias("delay"),
        )
        for i in range(len(steps) - 1)
    ]
    exploded = firsts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    valid = F.when(F.col("delay") >= 0, F.col("delay"))
    result = exploded.groupBy("from_step", "to_step", "step_order").agg(
        F.count(valid).alias("sessions"),
        F.avg(valid).alias("mean_seconds"),
        F.max(valid).alias("max_seconds"),
    )
    # Every pair appears even when no session holds both steps.
    skeleton = firsts.sparkSession.createDataFrame(
        [(steps[i], steps[i + 1], i + 1) for i in range(len(steps) - 1)],
        "from_step string, to_step string, step_order int",
    )
    return (
        skeleton.join(result, ["from_step", "to_step", "step_order"], "left")
        .select(
            "from_step",
            "to_step",
            "step_order",
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
            "mean_seconds",
            "max_seconds",
        )
    )


def session_funnel_paths(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """How many sessions follow each order of first reaching the funnel steps.

    A session's path lists the funnel steps it contains, ordered by the time each
    step was first reached (steps seen only on untimed events go last; ties keep
    funnel order), joined by ``" > "``. A session with no funnel step has the
    empty path. One conditional aggregate per session gives each step's first
    time, so a session of any length reduces map-side to one row; with five
    steps there are at most 326 distinct paths, so the share and rank are
    computed over a result of bounded size.
    """
    keys = ["user_id", "session_id"]
    firsts = sessions.groupBy(*keys).agg(
        *[F.max(F.col("event_name") == s).alias(f"_r{i}") for i, s in enumerate(steps)],
        *[F.min(F.when(F.col("event_name") == s, F.col("event_timestamp"))).alias(f"_t{i}") for i, s in enumerate(steps)],
    )
    entries = F.array(
        *[
            F.when(
                F.col(f"_r{i}"),
                F.struct(
                    F.col(f"_t{i}").isNull().alias("untimed"),
                    F.col(f"_t{i}").alias("at"),
                    F.lit(i + 1).alias("step_order"),
                    F.lit(s).alias("step"),
                ),
            )
            for i, s in enumerate(steps)
        ]
    )
    ordered = F.array_sort(F.filter(entries, lambda e: e.isNotNull()))
    paths = firsts.select(
        F.array_join(F.transform(ordered, lambda e: e["step"]), " > ").alias("path"),
        F.size(ordered).alias("steps_in_path"),
    )
    counted = paths.groupBy("path", "steps_in_path").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("path")))
    return counted.select(
        "path",
        "steps_in_path",
        "sessions",
        round_half_up(percent(F.col("sessions"), total), 2).alias("pct_of_sessions"),
        rank.alias("path_rank"),
    )


def funnel_moves(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """``(step, next, n)``: how often sessions went from one step to the next, counted from 1.

    ``step`` 0 is the start of a session and ``next`` 0 its end. A session ends with
    its first completed last step. Steps at the same moment follow in funnel order.
    Events are first brought together per session and half hour, so a session that
    never ends is spread over many tasks; only half hours are then put in order.
    """
    at, goal = F.col("event_timestamp"), len(steps)
    known = sessions.where(at.isNotNull() & F.col("event_name").isin(*steps))
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_name")).cast("int")
    seen = F.array_sort(F.collect_set(F.struct(at.alias("at"), step.alias("step"))))
    slots = known.groupBy("session_id", F.floor(minute_index(at) / 30).alias("slot")).agg(seen["step"].alias("path"))
    ordered = Window.partitionBy("session_id").orderBy("slot")
    done = F.array_contains("path", goal)
    slots = slots.select(
        "path",
        done.alias("done"),
        F.max(done).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("over"),
        F.lag("slot").over(ordered).isNull().alias("first"),
        F.coalesce(F.lead(F.col("path")[0]).over(ordered), F.lit(0)).alias("after"),
    )
    slots = slots.where(~F.coalesce("over", F.lit(False)))
    path = F.when(F.col("done"), F.slice("path", F.lit(1), F.array_position("path", goal).cast("int"))).otherwise(F.concat("path", F.array("after")))
    path = F.when(F.col("first"), F.concat(F.array(F.lit(0)), path)).otherwise(path)
    moves = slots.select(path.alias("path")).where(F.size("path") > 1)
    pairs = F.arrays_zip(F.slice("path", F.lit(1), F.size("path") - 1).alias("step"), F.slice("path", F.lit(2), F.size("path") - 1).alias("next"))
    return moves.select(F.inline(pairs)).groupBy("step", "next").agg(F.count("*").alias("n"))


def funnel_step_value(sessions: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, fewer_leave: float = 0.1) -> DataFrame:
    """Per step before the last: how often sessions leave there, the chance to complete from there, and the gain if fewer left.

    The next move is taken to depend on the current step only, which makes a session
    an absorbing Markov chain. ``extra_completions`` is how many more sessions would
    complete if the step's share of leaving fell by ``fewer_leave`` of itself and its
    other moves grew in proportion. Only the counted moves, at most one for each pair
    of steps, come to the driver.
    """
    k = len(steps)
    counts = np.zeros((k, k + 1))
    for step, after, n in funnel_moves(sessions, steps).collect():
        counts[step, after] = n
    starts, visits = counts[0, 1:], counts[1:].sum(axis=1)
    shares = counts[1:] / np.maximum(visits, 1)[:, None]

    def completing(shares: np.ndarray) -> np.ndarray:
        """The chance to reach the last step from each earlier one."""
        return np.linalg.solve(np.eye(k - 1) - shares[:, 1:k], shares[:, k])

    chance, rows = completing(shares), []
    for i, step in enumerate(steps[:-1]):
        leave, extra = shares[i, 0], 0.0
        if 0 < leave < 1:
            better = shares.copy()
            better[i] *= (1 - leave * (1 - fewer_leave)) / (1 - leave)
            better[i, 0] = leave * (1 - fewer_leave)
            extra = float(starts[: k - 1] @ (completing(better) - chance))
        seen = visits[i] > 0
        rows.append((step, i + 1, int(visits[i]), float(leave) if seen else None, float(chance[i]) if seen else None, extra))
    schema = "funnel_step string, step_order int, visits long, leave_rate double, completion_probability double, extra_completions double"
    return sessions.sparkSession.createDataFrame(rows, schema)
