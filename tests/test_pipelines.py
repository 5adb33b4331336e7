"""Whole jobs: the quality report, the batch build, loading, CSV round trips and incremental merges."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortly.functions.expressions import trim_spaces
from cohortly.operators import quality
from cohortly.operators.cleaning import clean_transactions
from cohortly.operators.ltv import completed_totals
from cohortly.operators.sessions import clean_and_sessionize
from cohortly.plans import incremental, jobs, warehouse
from cohortly.sources import state
from cohortly.sources.raw import read_csv, read_raw
from cohortly.sources.schemas import EVENT_LOG
from cohortly.sources.sinks import Warehouse, export_csv
from tests.conftest import data_root


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_quality_report_agrees_with_each_check(spark, sf001):
    report = {r["check_name"]: r for r in jobs.quality_report(spark, sf001).collect()}
    assert len(report) == 31
    assert len(quality.declared_checks()) == 31
    assert report["events.event_name.accepted_values"]["failures"] == jobs.check_event_names(spark, sf001).count()
    assert report["events.user_id.relationship"]["failures"] == jobs.check_orphan_events(spark, sf001).count()
    assert report["events.user_id.relationship"]["severity"] == "warn"
    assert report["events.user_id.relationship"]["status"] in ("pass", "warn")
    assert report["negative_amounts"]["failures"] == jobs.check_negative_amounts(spark, sf001).count()
    assert report["users.user_id.unique"]["failures"] == jobs.check_duplicate_user_ids(spark, sf001).count()
    for r in report.values():
        expected = "pass" if r["failures"] == 0 else ("warn" if r["severity"] == "warn" else "fail")
        assert r["status"] == expected


def test_warehouse_build_counts_and_stored_marts(spark, sf001):
    counts = {r["relation"]: r["row_count"] for r in warehouse.warehouse_build(spark, sf001).collect()}
    assert counts["funnel_conversion"] == 5
    assert counts["clean_events"] == counts["sessionize_events"] == jobs.clean_events(spark, sf001).count()
    stored = Warehouse(spark).read("cohort_ltv")
    assert rows(stored) == rows(jobs.cohort_ltv(spark, sf001))


def test_dashboard_refresh_headline(spark, sf001):
    head = warehouse.dashboard_refresh(spark, sf001).collect()
    assert len(head) == 1
    summary = jobs.funnel_summary(spark, sf001).collect()[0]
    uplift = jobs.experiment_uplift(spark, sf001).collect()[0]
    assert head[0]["page_views"] == summary["page_views"]
    assert head[0]["uplift_points"] == uplift["uplift_points"]


def test_ingest_is_repeatable_and_rejects_wrong_schema(spark, sf001, tmp_path):
    first = rows(warehouse.ingest_raw_tables(spark, sf001))
    second = rows(warehouse.ingest_raw_tables(spark, sf001))
    assert first == second == rows(jobs.raw_row_counts(spark, sf001))
    bad = tmp_path / "bad"
    spark.range(3).withColumnRenamed("id", "user_id").write.parquet(str(bad / "app_users.parquet"))
    with pytest.raises(warehouse.SchemaMismatch):
        warehouse.read_declared(spark, str(bad), "app_users")


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values that are hard to carry through CSV.
    t = dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    data = [
        ("e1", " padded ", 'quote " inside', t, t),
        ("e2", "", "comma, and\nnewline", None, t),
        (None, "tab\there", "no-break space\u00a0", dt.datetime(2026, 3, 2, 10, 0, 0), t),
        ('"', "\\", "", t, t),
    ]
    df = spark.createDataFrame(data, EVENT_LOG)
    path = str(tmp_path / "csv")
    export_csv(df, path, EVENT_LOG.names)
    back = read_csv(spark, path, EVENT_LOG)
    assert rows(back) == rows(df)


def test_csv_read_fails_on_bad_header_or_type(spark, tmp_path):
    bad_header = tmp_path / "h"
    bad_header.mkdir()
    (bad_header / "part.csv").write_text("id,user_id,event_name,event_timestamp,received_at\na,b,c,,\n")
    with pytest.raises(Exception):
        read_csv(spark, str(bad_header), EVENT_LOG).collect()
    bad_type = tmp_path / "t"
    bad_type.mkdir()
    (bad_type / "part.csv").write_text(
        "event_id,user_id,event_name,event_timestamp,received_at\na,b,c,not a time,2026-03-02T10:00:00.000000\n"
    )
    with pytest.raises(Exception):
        read_csv(spark, str(bad_type), EVENT_LOG).collect()


def test_export_sessions_csv_reads_back_the_sessions(spark):
    odd = os.path.join(data_root(), "odd")
    assert rows(warehouse.export_sessions_csv(spark, odd)) == rows(jobs.sessionize_events(spark, odd))


def test_earlier_results_stay_readable_after_a_rebuild(spark, sf001):
    odd = os.path.join(data_root(), "odd")
    first = jobs.funnel_conversion(spark, sf001)
    ordered = jobs.ordered_funnel(spark, sf001)
    wanted = rows(jobs.funnel_conversion(spark, sf001))
    warehouse.warehouse_build(spark, odd)
    assert rows(first) == wanted != rows(Warehouse(spark).read("funnel_conversion"))
    assert ordered.count() == 5


def test_two_builds_over_one_folder_at_once(spark):
    odd = os.path.join(data_root(), "odd")
    with ThreadPoolExecutor(2) as pool:
        both = [pool.submit(lambda: rows(job(spark, odd))) for job in (warehouse.warehouse_build, warehouse.warehouse_build)]
        first, second = (b.result() for b in both)
    assert first == second and len(first) == 10


def test_event_merge_finds_new_rows_wherever_they_arrive(spark, tmp_path):
    odd = os.path.join(data_root(), "odd")
    raw = read_raw(spark, odd, "event_log")
    root = str(tmp_path / "events")
    # Every third row is missing at first, and so is all that arrives after a time inside a day.
    early = raw.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) != 0).where("received_at < timestamp_ntz'2026-05-13 11:00:00'")
    for known in (raw.where("false"), early, raw, raw):
        store = incremental.merge_event_batches(spark, known, root, days_per_batch=60)
        assert rows(store.sessionized_events()) == rows(clean_and_sessionize(known))
    assert rows(store.cleaned_events()) == rows(jobs.clean_events(spark, odd))


def test_a_late_event_renumbers_sessions_without_storing_earlier_events_again(spark, tmp_path):
    at = F.expr("timestamp_ntz'2026-03-02 10:00:00' + make_interval(0, 0, 0, 0, 0, 0, id)")
    busy = spark.range(1000).select(F.col("id").cast("string").alias("event_id"), F.lit("u").alias("user_id"), F.lit("page_view").alias("event_name"), at.alias("event_timestamp"))
    late = busy.limit(1).withColumns({"event_id": F.lit("late"), "event_timestamp": F.expr("timestamp_ntz'2026-03-01 10:00:00'")})
    store = incremental.SessionStore(spark, str(tmp_path / "store"))
    for number, batch in enumerate((busy, late)):
        store.merge(batch, number)
    assert rows(store.sessionized_events()) == rows(clean_and_sessionize(busy.unionByName(late)))
    assert store.sessions.read().count() <= 3


def test_event_merge_reads_its_source_twice_however_many_batches_it_makes(spark, tmp_path):
    # Made-up events: a repeated row, one without a time, one without an id, and a day on which no event has a user.
    day = dt.datetime(2026, 3, 2, 10)
    days = [day + dt.timedelta(days=i) for i in range(4)]
    events = [(f"e{i}", f"u{i % 2}", "page_view", at, at) for i, at in enumerate(days) if i != 2]
    events += [events[0], ("e7", None, "page_view", day, days[2]), ("e8", "u0", "page_view", None, days[1]), (None, "u1", "signup", day, days[3])]
    raw = spark.createDataFrame(events, EVENT_LOG)
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda value: (read.add(1), value)[1], StringType()).asNondeterministic()
    source = raw.select(counted("event_id").alias("event_id"), *raw.columns[1:])
    store = incremental.merge_event_batches(spark, source, str(tmp_path / "events"), days_per_batch=1)
    assert rows(store.sessionized_events()) == rows(clean_and_sessionize(raw))
    assert store.next_batch() == 4
    # Once to find the days with new rows, once to store these.
    assert read.value == 2 * len(events)


def test_a_stop_between_steps_of_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    odd = os.path.join(data_root(), "odd")
    raw = read_raw(spark, odd, "event_log")

    def stop(*_):
        raise KeyboardInterrupt

    for i, name in enumerate(["sessionize", "latest_per"]):
        root = str(tmp_path / f"stopped-{i}")
        incremental.merge_event_batches(spark, raw.where("received_at < timestamp_ntz'2026-04-20'"), root, days_per_batch=60)
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(incremental, name, stop)
            incremental.merge_event_batches(spark, raw, root, days_per_batch=60)
        assert rows(incremental.merge_event_batches(spark, raw, root, days_per_batch=60).sessionized_events()) == rows(clean_and_sessionize(raw))


def test_payment_merge_takes_new_rows_of_old_and_new_months(spark, tmp_path):
    raw = read_raw(spark, os.path.join(data_root(), "odd"), "payments")
    old = raw.where("transaction_timestamp is null or transaction_timestamp < timestamp_ntz'2026-05-10'")
    for known in (old.where(F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 0), old, raw, raw):
        totals = incremental.merge_payment_batches(spark, known, str(tmp_path / "payments"))
        assert rows(totals) == rows(completed_totals(clean_transactions(known)).select(totals.columns))


def test_payment_merge_forgets_payments_that_are_gone(spark, tmp_path):
    raw = read_raw(spark, os.path.join(data_root(), "odd"), "payments")
    may = F.coalesce(F.date_format("transaction_timestamp", "yyyy-MM") == "2026-05", F.lit(False))
    refunded = raw.withColumn("status", F.when(may, F.lit("refunded")).otherwise(F.col("status")))
    assert completed_totals(clean_transactions(raw.where(may))).count() > 0
    for known in (raw, refunded, raw, raw.where(~may), raw.where(~may), raw):
        totals = incremental.merge_payment_batches(spark, known, str(tmp_path / "payments"))
        assert rows(totals) == rows(completed_totals(clean_transactions(known)).select(totals.columns))


def test_folded_batches_keep_their_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "FOLD_AFTER", 3)
    schema = StructType([StructField("user_id", StringType()), StructField("n", LongType())])
    log = state.BatchLog(spark, str(tmp_path / "log"), schema, state.latest_per("user_id"))
    for batch in [*range(9), 8]:
        log.write(spark.createDataFrame([("a", batch), (f"b{batch}", 1)], schema), batch)
    assert rows(log.read()) == Counter([("a", 8), *((f"b{i}", 1) for i in range(9))])


def test_only_edge_spaces_are_trimmed(spark):
    # Made-up labels: a space before a final newline is not at the end.
    found = spark.createDataFrame([("abc \n",), ("\u00a0abc \u2003",)], "v string").select(trim_spaces("v")).collect()
    assert [r[0] for r in found] == ["abc \n", "abc"]
