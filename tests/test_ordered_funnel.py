"""The ordered funnel over sessions of any length, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from cohortly.functions.expressions import FUNNEL_STEPS
from cohortly.operators.funnel import ordered_funnel
from tests.test_plans import plan_text

SESSIONS = "user_id string, session_id string, event_name string, event_timestamp timestamp_ntz"


def steps_in_order(events) -> int:
    """How many steps follow each other, each at its earliest time not before the last one's."""
    reached, since = 0, dt.datetime.min
    for step in FUNNEL_STEPS:
        times = [at for name, at in events if name == step and at is not None and at >= since]
        if not times:
            break
        reached, since = reached + 1, min(times)
    return reached


def test_sessions_over_several_hours_are_counted_without_joining_events(spark):
    # Made-up sessions: few distinct times, so that steps often share one, spread over five hours.
    dice, start = random.Random(5), dt.datetime(1969, 12, 31, 22)
    rows = []
    for i in range(300):
        for _ in range(dice.randint(1, 12)):
            at = start + dt.timedelta(minutes=20 * dice.randint(0, 15)) if dice.random() < 0.9 else None
            rows.append((f"u{i % 7}", f"u{i % 7}_s{i}", dice.choice([*FUNNEL_STEPS, FUNNEL_STEPS[0], "wishlist_add", None]), at))
    sessions = defaultdict(list)
    for _, session, name, at in rows:
        sessions[session].append((name, at))
    reached = [steps_in_order(events) for events in sessions.values()]
    found = ordered_funnel(spark.createDataFrame(rows, SESSIONS))
    assert [r["sessions_reached"] for r in found.orderBy("step_order").collect()] == [sum(n > i for n in reached) for i in range(5)]
    assert max(reached) == 5
    assert "Join" not in plan_text(found)
