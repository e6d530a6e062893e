"""Refresh runs that stop after any piece of work, on small tables made here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktide.plans import batch_jobs, refresh
from clicktide.schemas import CLICK_LOG, LINK_CATALOG, OWNER_DAILY_STATS, TRACK_REQUESTS
from clicktide.sources.key_index import KeyIndex

AS_OF = "2026-06-06 12:00:00"
CUTOFF = dt.datetime(2026, 3, 8, 12)


def event(i, time, link=1, ip="1.1.1.1"):
    return (i, f"key-{i}", 10 * link, link, "", "agent", ip, "US", "desktop", "Other", time, time)


def request(i, time, link="1", key="", ip="2.2.2.2"):
    return (i, time, link, key, ip, "", "agent", "", "")


@pytest.fixture()
def tables(spark):
    june, hour = dt.datetime(2026, 6, 1, 10), dt.timedelta(hours=1)
    log = [event(1, CUTOFF - hour), event(2, CUTOFF), event(3, june), event(4, june + hour, 2), event(5, CUTOFF - 50 * hour)]
    requests = [
        request(100, june, key="key-3"), request(101, june, key="key-1"), request(102, june, "2"), request(102, june, "2"),
        request(103, june + 30 * hour, ip="3.3.3.3"), request(104, june, "3"), request(105, june, "x"), request(106, CUTOFF + hour),
    ]
    links = [(i, 10 * i, "t", "u", i, i < 3, "", 100, june, june) for i in (1, 2, 3)]
    daily = [(10, june.date(), 77, 7, None, 0, june), (10, CUTOFF.date(), 55, 5, 1, 5, june), (99, june.date(), 1, 1, 1, 1, june)]
    make = spark.createDataFrame
    return make(log, CLICK_LOG), make(daily, OWNER_DAILY_STATS), make(links, LINK_CATALOG), make(requests, TRACK_REQUESTS)


def content(store):
    """All stored tables without times of writing."""
    frames = [store.log(), store.link_counters(), *map(store.table, refresh.ROLLUPS), store.audits.read()]
    times = ("ingested_at", "updated_at", "created_at", "started_at", "finished_at")
    return [sorted(map(str, frame.drop(*times).collect())) for frame in frames]


def run(spark, path, tables, run_id=1):
    log, daily, links, requests = tables
    store = refresh.AnalyticsStore(spark, path, lambda: links)
    store.import_tables(log, daily)
    return store, store.refresh(requests, run_id, AS_OF)


def test_run_equals_a_run_stopped_after_every_piece_of_work(spark, tables, scratch, monkeypatch):
    whole, report = run(spark, f"{scratch}/whole", tables)
    assert (report["expired"], report["requests"], report["new_events"]) == (2, 8, 4)
    assert report["daily"] == {"inserted": 2, "updated": 1}
    rows = {(r.user_id, str(r.date)): r[2:6] for r in whole.table("daily").collect()}
    assert rows == {
        (10, "2026-06-01"): (2, 2, 1, 2), (10, "2026-06-02"): (1, 1, 1, 1), (20, "2026-06-01"): (2, 2, 2, 2),
        (10, "2026-03-08"): (55, 5, 1, 5), (99, "2026-06-01"): (1, 1, 1, 1),
    }
    assert {r.id: r.click_count for r in whole.link_counters().collect()} == {1: 103, 2: 101, 3: 100}

    append, stops = refresh.sinks.append, []

    def stop_once(frame, path, *args):
        """Fail before a step is recorded, the first time it is tried."""
        name = frame.first()["step"]
        if name not in stops:
            stops.append(name)
            raise InterruptedError(name)
        append(frame, path, *args)

    monkeypatch.setattr(refresh.sinks, "append", stop_once)
    for _ in range(30):
        try:
            stopped, again = run(spark, f"{scratch}/stopped", tables)
            break
        except InterruptedError:
            pass
    speed = again.pop("requests_per_second"), report.pop("requests_per_second")
    assert len(stops) == 14 and again == report and min(speed) > 0
    assert content(stopped) == content(whole)

    before = content(whole)[:-1]
    later, report = run(spark, f"{scratch}/whole", tables, run_id=2)
    assert (report["expired"], report["new_events"], report["daily"]) == (0, 0, {"inserted": 0, "updated": 0})
    assert content(later)[:-1] == before


def test_owner_days_are_computed_once_for_both_tables(spark, tables, scratch, monkeypatch):
    compute, calls = refresh.rollups.owner_day_aggregates, []
    monkeypatch.setattr(refresh.rollups, "owner_day_aggregates", lambda log: calls.append(log) or compute(log))
    store, _ = run(spark, scratch, tables)
    assert len(calls) == 1
    rows = {(r.user_id, str(r.snapshot_date)): (r.total_clicks, r.source_event_max_id) for r in store.table("snapshots").collect()}
    assert rows == {(10, "2026-06-01"): (2, 101), (10, "2026-06-02"): (1, 103), (20, "2026-06-01"): (2, 102)}


def test_merges_do_not_read_the_new_events_again(spark, tables, scratch, monkeypatch):
    log, daily, links, requests = tables
    # The second link has no owner, so its events belong to no owner-day.
    links = links.withColumn("user_id", F.when(F.col("id") != 2, F.col("user_id")))
    store = refresh.AnalyticsStore(spark, scratch, lambda: links)
    read, calls = store.events.of, []
    monkeypatch.setattr(store.events, "of", lambda run_id: calls.append(run_id) or read(run_id))
    store.import_tables(log, daily)
    assert store.refresh(requests, 1, AS_OF)["new_events"] == 4 and calls == [1]
    assert {(r.link_id, str(r.hour)): r.click_count for r in store.table("hourly").collect()} == {
        (1, "2026-06-01 10:00:00"): 2, (2, "2026-06-01 10:00:00"): 1, (1, "2026-06-02 16:00:00"): 1, (1, "2026-03-08 13:00:00"): 1,
    }
    assert {(r.user_id, str(r.snapshot_date)) for r in store.table("snapshots").collect()} == {(10, "2026-06-01"), (10, "2026-06-02")}


def test_each_bucket_of_keys_is_one_file(spark, scratch):
    index = KeyIndex(spark, f"{scratch}/keys", 4)
    index.load_log(spark.range(0, 1000, 1, 10).selectExpr("concat('key-', id) AS idempotency_key"))
    assert len(spark.table(index.table).inputFiles()) == 4
    assert index.keys_except(0).distinct().count() == 1000


def test_second_sweep_keeps_the_keys_of_events_accepted_since(spark, tables, scratch):
    log, _, links, requests = tables
    links.write.parquet(f"{scratch}/link_catalog.parquet")
    log.write.parquet(f"{scratch}/click_log.parquet")
    again = requests.filter("idempotency_header = 'key-1'")
    ingest = lambda batch: batch_jobs.ingest_requests(spark, scratch, f"{scratch}/log", batch, again)["new_events"]
    sweep = lambda: batch_jobs.sweep_retention(spark, f"{scratch}/log", AS_OF, stored_log=log)
    assert ingest(0) == 0
    sweep()
    assert ingest(1) == 1
    sweep()
    assert ingest(2) == 0
