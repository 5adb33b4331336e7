"""Abandoned checkouts over a stream that stops and starts, in several orders of arrival; the events are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortly.sources.schemas import APP_USERS, EVENT_LOG
from cohortly.streaming import jobs

DAY = dt.datetime(2026, 3, 2, 10, 29, 59, 999_999)
HALF_HOUR, MICRO = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
START, DONE = "checkout_start", "checkout_complete"
CHECKOUTS = [
    ("same moment", START, DAY), ("same moment", DONE, DAY),
    ("last moment", " Checkout_Start", DAY), ("last moment", "CHECKOUT_COMPLETE ", DAY + HALF_HOUR),
    ("too late", START, DAY), ("too late", DONE, DAY + HALF_HOUR + MICRO),
    ("before", START, DAY), ("before", DONE, DAY - MICRO),
    ("two starts", START, DAY), ("two starts", START, DAY + MICRO), ("two starts", DONE, DAY + HALF_HOUR + MICRO),
    ("twice", START, DAY), ("twice", START, DAY), ("twice", START, DAY + 100 * HALF_HOUR),
    ("other's", START, DAY), ("other", DONE, DAY), ("tab", START + "\t", DAY), ("untimed", START, None), (None, START, DAY),
]
ABANDONED = {("too late", DAY), ("before", DAY), ("two starts", DAY), ("twice", DAY), ("twice", DAY + 100 * HALF_HOUR), ("other's", DAY)}
USERS = [("twice", None, None, None, " B@x"), ("twice", None, None, None, "A@x"), ("before", None, None, None, None)]


@pytest.mark.parametrize("order", ["as happened", "reversed", "shuffled"])
def test_any_order_of_arrival(spark, tmp_path, order):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    users = spark.createDataFrame(USERS, APP_USERS)
    events = [(f"e{i}", *event, DAY) for i, event in enumerate(CHECKOUTS)]
    if order != "as happened":
        events.reverse()
    if order == "shuffled":
        random.Random(1).shuffle(events)
    for low in range(0, len(events), 7):
        spark.createDataFrame(events[low : low + 7], EVENT_LOG).coalesce(1).write.mode("append").parquet(source)
        found = jobs.stream_abandoned_checkouts(spark, source, users, state)
    assert sorted(map(tuple, found.collect())) == sorted((u, at, "a@x" if u == "twice" else None) for u, at in ABANDONED)
    due = jobs.stream_abandoned_checkouts(spark, source, users, state, due_by=DAY + 2 * HALF_HOUR)
    assert due.count() == len(ABANDONED) - 1


def test_late_completion_withdraws_a_listed_checkout(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    users = spark.createDataFrame([], APP_USERS)
    counts = []
    for event in [("e1", "u", START, DAY, DAY), ("e2", "u", "page_view", DAY, DAY), ("e3", "u", DONE, DAY + HALF_HOUR, DAY + 90 * HALF_HOUR)]:
        spark.createDataFrame([event], EVENT_LOG).coalesce(1).write.mode("append").parquet(source)
        counts.append(jobs.stream_abandoned_checkouts(spark, source, users, state).count())
    assert counts == [1, 1, 0]
