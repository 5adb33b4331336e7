"""Sessionization rules on small hand-built events, and invariants on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortly.operators.cleaning import clean_events
from cohortly.operators.sessions import clean_and_sessionize, sessionize
from cohortly.sources.raw import read_raw
from cohortly.sources.schemas import EVENT_LOG
from tests.conftest import data_root

T = dt.datetime
SCHEMA = "event_id string, user_id string, event_name string, event_timestamp timestamp_ntz"


def labels(spark, rows, **kwargs):
    df = spark.createDataFrame(rows, SCHEMA)
    out = sessionize(df, **kwargs).select("event_id", "session_id").collect()
    return {r["event_id"]: r["session_id"] for r in out}


def test_gap_counts_minute_boundaries(spark):
    rows = [
        ("a1", "u", "page_view", T(2026, 3, 2, 10, 0, 0)),
        ("a2", "u", "signup", T(2026, 3, 2, 10, 30, 59)),  # 30 boundaries: same session
        ("a3", "u", "page_view", T(2026, 3, 2, 11, 0, 59)),  # 30 boundaries after 10:30: same
        ("a4", "u", "page_view", T(2026, 3, 2, 11, 32, 0)),  # 32 boundaries: new session
        ("a5", "u", "page_view", T(2026, 3, 2, 12, 3, 0)),  # 31 boundaries: new session
        ("a6", "u", "page_view", T(2026, 3, 2, 12, 33, 59)),  # 30 boundaries: same
    ]
    assert labels(spark, rows) == {"a1": "u_s1", "a2": "u_s1", "a3": "u_s1", "a4": "u_s2", "a5": "u_s3", "a6": "u_s3"}


def test_short_elapsed_time_can_still_split(spark):
    rows = [
        ("b1", "u", "page_view", T(2026, 3, 2, 10, 0, 59)),
        ("b2", "u", "page_view", T(2026, 3, 2, 10, 31, 0)),  # 30 min 1 s elapsed, 31 boundaries
    ]
    assert labels(spark, rows) == {"b1": "u_s1", "b2": "u_s2"}


def test_null_times_sort_last_and_the_first_joins_the_running_session(spark):
    rows = [
        ("c1", "u", "page_view", T(2026, 3, 2, 10, 0, 0)),
        ("c2", "u", "signup", None),
        ("c3", "u", "add_to_cart", None),
        ("c0", "v", "page_view", None),  # a user with only untimed events starts at s1
    ]
    assert labels(spark, rows) == {"c1": "u_s1", "c2": "u_s1", "c3": "u_s2", "c0": "v_s1"}


def test_sessions_cross_midnight_and_chunk_edges(spark):
    rows = [
        ("d1", "u", "page_view", T(2026, 3, 2, 23, 50, 0)),
        ("d2", "u", "signup", T(2026, 3, 3, 0, 10, 0)),  # next day, 20 minutes later
        ("d3", "u", "page_view", T(2026, 3, 5, 0, 0, 0)),
    ]
    expected = {"d1": "u_s1", "d2": "u_s1", "d3": "u_s2"}
    assert labels(spark, rows) == expected


def test_events_before_1970_and_ties(spark):
    rows = [
        ("e2", "u", "signup", T(1969, 12, 31, 23, 59, 0)),
        ("e1", "u", "page_view", T(1969, 12, 31, 23, 59, 0)),
        ("e3", "u", "page_view", T(1970, 1, 1, 0, 40, 0)),
    ]
    assert labels(spark, rows) == {"e1": "u_s1", "e2": "u_s1", "e3": "u_s2"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fused_path_partitions_and_time_zone_do_not_change_sessions(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    raw = read_raw(spark, data_dir, "event_log")
    base = Counter(tuple(r) for r in sessionize(clean_events(raw)).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        fused = Counter(tuple(r) for r in clean_and_sessionize(raw.repartition(3)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert fused == base


def test_every_row_kept_and_ids_well_formed(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    events = clean_events(read_raw(spark, data_dir, "event_log"))
    sessions = sessionize(events)
    assert sessions.count() == events.count()
    bad = sessions.where(
        ~F.col("session_id").startswith(F.concat(F.col("user_id"), F.lit("_s")))
    ).count()
    assert bad == 0
    assert [f.name for f in sessions.schema.fields] == [*EVENT_LOG.names[:4], "session_id"]
