"""Persisting jobs: replays change nothing, only touched partitions are rewritten,
emptied dates disappear, retention reports what it removed, runs are audited."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clicktide.operators import ingest as ingest_ops
from clicktide.operators import rollups
from clicktide.plans import batch_jobs
from clicktide.plans.common import Tables
from clicktide.schemas import CLICK_LOG, DAY_SNAPSHOTS, OWNER_DAILY_STATS, WORKER_RUNS
from clicktide.sources import sinks
from conftest import data_root
from oracle import spark_rows


def _rows(df, drop=()):
    return sorted(spark_rows(df, drop)[1], key=repr)


def _event(i, user, link, ip, when):
    # A made-up stored click.
    return (i, f"key-{i}", user, link, "", "ua", ip, "US", "desktop", "Other", when, when)


def test_ingest_replay_and_counters(spark, scratch):
    root = data_root("sf0.01")
    t = Tables(spark, root)
    log_dir = f"{scratch}/log"
    first = batch_jobs.ingest_requests(spark, root, log_dir, 7)
    again = batch_jobs.ingest_requests(spark, root, log_dir, 7)
    assert first == again and first["new_events"] > 0
    enriched = ingest_ops.enriched_requests(t.track_requests, t.link_catalog)
    fresh = ingest_ops.new_events(enriched, t.click_log)
    stored = sinks.read_stored(spark, f"{log_dir}/events", CLICK_LOG)
    assert _rows(stored, ("ingested_at",)) == _rows(fresh, ("ingested_at",))
    batch_jobs.write_link_counters(spark, root, log_dir, f"{scratch}/links")
    written = spark.read.parquet(f"{scratch}/links")
    assert _rows(written) == _rows(ingest_ops.advance_link_counters(t.link_catalog, fresh))
    # A later batch with the same requests adds nothing: every key is already logged.
    assert batch_jobs.ingest_requests(spark, root, log_dir, 8)["new_events"] == 0


def test_daily_rollup_upsert_audit_and_idempotence(spark, scratch):
    log = Tables(spark, data_root("sf0.01")).click_log
    tables = f"{scratch}/tables"
    r1 = batch_jobs.run_daily_rollup(spark, log, tables, "2026-05-03")
    r2 = batch_jobs.run_daily_rollup(spark, log, tables, "2026-05-04")
    r3 = batch_jobs.run_daily_rollup(spark, log, tables, "2026-05-03")
    assert r1["rows_inserted"] > 0 and r1["rows_updated"] == 0
    assert r3["rows_inserted"] == 0 and r3["rows_updated"] == r1["rows_inserted"]
    daily = sinks.read_stored(spark, f"{tables}/daily", OWNER_DAILY_STATS)
    want = rollups.daily_owner_rollup(log).filter(F.col("date").isin(dt.date(2026, 5, 3), dt.date(2026, 5, 4)))
    assert _rows(daily, ("updated_at",)) == _rows(want, ("updated_at",))
    runs = sinks.read_stored(spark, f"{tables}/worker_runs", WORKER_RUNS).collect()
    assert [r.status for r in runs] == ["succeeded"] * 3
    assert sorted(r.rows_processed for r in runs) == sorted([r1["rows_inserted"], r2["rows_inserted"], r1["rows_inserted"]])
    snaps = spark.read.parquet(f"{tables}/snapshots")
    assert snaps.count() == daily.count()


def test_failed_run_leaves_failed_audit_row(spark, scratch):
    log = Tables(spark, data_root("sf0.01")).click_log
    broken = log.withColumn("user_id", F.expr("cast('not a number' as bigint)"))
    with pytest.raises(Exception):
        batch_jobs.run_daily_rollup(spark, broken, f"{scratch}/t", "2026-05-03")
    runs = sinks.read_stored(spark, f"{scratch}/t/worker_runs", WORKER_RUNS).collect()
    assert len(runs) == 1 and runs[0].status == "failed" and runs[0].error


def test_hourly_rollup_upsert(spark, scratch):
    log = Tables(spark, data_root("sf0.01")).click_log
    tables = f"{scratch}/tables"
    batch_jobs.run_hourly_rollup(spark, log, tables, "2026-05-03 10:00:00")
    batch_jobs.run_hourly_rollup(spark, log, tables, "2026-05-03 11:00:00")
    batch_jobs.run_hourly_rollup(spark, log, tables, "2026-05-03 10:00:00")
    stored = spark.read.parquet(f"{tables}/hourly").drop("hour_date")
    hours = [dt.datetime(2026, 5, 3, 10), dt.datetime(2026, 5, 3, 11)]
    want = rollups.hourly_link_rollup(log).filter(F.col("hour").isin(*hours))
    assert _rows(stored.select(*want.columns), ("updated_at",)) == _rows(want, ("updated_at",))


def test_upsert_twice_equals_once_and_keeps_other_dates(spark, scratch):
    t = Tables(spark, data_root("sf0.01"))
    path = f"{scratch}/daily"
    sinks.replace_partitions(t.owner_daily_stats, path, ("date",))
    fresh = rollups.daily_owner_rollup(t.click_log).filter(F.col("date") == dt.date(2026, 5, 20))
    batch_jobs.upsert_daily(spark, path, fresh)
    once = _rows(sinks.read_stored(spark, path, OWNER_DAILY_STATS), ("updated_at",))
    batch_jobs.upsert_daily(spark, path, fresh)
    twice = _rows(sinks.read_stored(spark, path, OWNER_DAILY_STATS), ("updated_at",))
    assert once == twice
    others = sinks.read_stored(spark, path, OWNER_DAILY_STATS).filter(F.col("date") != dt.date(2026, 5, 20))
    assert _rows(others) == _rows(t.owner_daily_stats.filter(F.col("date") != dt.date(2026, 5, 20)))


def test_rebuild_range_empties_dates_without_events(spark, scratch):
    day = dt.datetime(2026, 5, 2, 9, 30)
    log = spark.createDataFrame(
        [_event(1, 5, 50, "a", day), _event(2, 5, 51, "a", day + dt.timedelta(hours=2))], CLICK_LOG
    )
    tables = f"{scratch}/tables"
    stale = spark.createDataFrame(
        [(5, dt.date(2026, 5, 1), 9, 9, 50, 9, day), (5, dt.date(2026, 5, 2), 1, 1, None, 1, day),
         (5, dt.date(2026, 4, 30), 3, 2, 50, 3, day)],
        OWNER_DAILY_STATS,
    )
    sinks.replace_partitions(stale, f"{tables}/daily", ("date",))
    batch_jobs.rebuild_daily_range(spark, log, tables, "2026-05-01", "2026-05-02")
    got = {(r.date.isoformat(), r.total_clicks, r.unique_visitors, r.top_link_id, r.top_link_clicks)
           for r in sinks.read_stored(spark, f"{tables}/daily", OWNER_DAILY_STATS).collect()}
    assert got == {("2026-04-30", 3, 2, 50, 3), ("2026-05-02", 2, 1, 50, 1)}


def test_retention_sweep_counts_and_keeps_boundary(spark, scratch):
    as_of = "2026-06-06 12:00:00"
    cutoff = dt.datetime(2026, 3, 8, 12, 0)
    events = [
        _event(1, 1, 1, "x", cutoff - dt.timedelta(days=3)),
        _event(2, 1, 1, "x", cutoff - dt.timedelta(seconds=1)),
        _event(3, 1, 1, "x", cutoff),
        _event(4, 1, 1, "x", cutoff + dt.timedelta(hours=5)),
    ]
    log_dir = f"{scratch}/log"
    df = spark.createDataFrame(events, CLICK_LOG).withColumn("event_date", F.to_date("event_time"))
    sinks.append(df.withColumn("batch_id", F.lit(0).cast("long")), f"{log_dir}/events", ("event_date", "batch_id"))
    assert batch_jobs.sweep_retention(spark, log_dir, as_of) == 2
    left = sorted(r.id for r in spark.read.parquet(f"{log_dir}/events").collect())
    assert left == [3, 4]
    assert batch_jobs.sweep_retention(spark, log_dir, as_of) == 0


def test_quarantine_and_documents(spark, scratch):
    root = data_root("sf0.01")
    batch_jobs.quarantine_requests(spark, root, f"{scratch}/clean", f"{scratch}/flagged")
    clean = spark.read.parquet(f"{scratch}/clean").count()
    flagged = spark.read.parquet(f"{scratch}/flagged")
    assert flagged.filter(F.col("reject_reason").isNull()).count() == 0
    distinct = Tables(spark, root).track_requests.select("request_id").distinct().count()
    assert clean + flagged.count() == distinct
    batch_jobs.write_metrics_report(spark, root, f"{scratch}/metrics")
    files = [f for f in os.listdir(f"{scratch}/metrics") if f.startswith("part-")]
    assert len(files) == 1
    lines = open(f"{scratch}/metrics/{files[0]}").read().splitlines()
    names = [line.split()[2] for line in lines if line.startswith("# TYPE")]
    assert names == sorted(names) and len(lines) == 2 * len(names)
    batch_jobs.write_history_documents(spark, root, f"{scratch}/history")
    docs = [json.loads(line) for line in spark.read.text(f"{scratch}/history").toLocalIterator() for line in [line.value]]
    assert docs and all(set(d["document"]) == {"events", "next_after"} for d in docs)


def test_account_writers(spark, scratch):
    root = data_root("sf0.01")
    t = Tables(spark, root)
    accounts_path = f"{scratch}/accounts"
    sinks.append(t.accounts, accounts_path)
    n = batch_jobs.register_accounts(spark, root, accounts_path, f"{scratch}/rejected")
    assert spark.read.parquet(accounts_path).count() == t.accounts.count() + n
    batch_jobs.create_links(spark, root, f"{scratch}/links")
    assert spark.read.parquet(f"{scratch}/links").count() == t.link_submissions.count()
    batch_jobs.revoke_sessions(spark, root, f"{scratch}/sessions")
    assert spark.read.parquet(f"{scratch}/sessions").count() <= t.login_sessions.count()


def test_ingest_with_key_index_matches_plain_run(spark, scratch):
    from clicktide.sources.key_index import KeyIndex

    root = data_root("odd")
    t = Tables(spark, root)
    index = KeyIndex(spark, f"{scratch}/keys", buckets=4)
    index.load_log(t.click_log)
    indexed = batch_jobs.ingest_requests(spark, root, f"{scratch}/a", 3, key_index=index)
    plain = batch_jobs.ingest_requests(spark, root, f"{scratch}/b", 3)
    assert indexed == plain
    again = batch_jobs.ingest_requests(spark, root, f"{scratch}/a", 3, key_index=index)
    assert again == indexed
    a = sinks.read_stored(spark, f"{scratch}/a/events", CLICK_LOG)
    b = sinks.read_stored(spark, f"{scratch}/b/events", CLICK_LOG)
    assert _rows(a, ("ingested_at",)) == _rows(b, ("ingested_at",))


def test_rebuild_keeps_snapshot_creation_time(spark, scratch):
    day = dt.datetime(2026, 5, 2, 9, 30)
    log = spark.createDataFrame([_event(1, 5, 50, "a", day), _event(2, 6, 51, "b", day)], CLICK_LOG)
    tables = f"{scratch}/tables"
    first = dt.datetime(2026, 5, 3, 0, 0)
    stored = spark.createDataFrame([(5, dt.date(2026, 5, 2), 9, 9, 50, 1, first)], DAY_SNAPSHOTS)
    sinks.replace_partitions(stored, f"{tables}/snapshots", ("snapshot_date",))
    batch_jobs.rebuild_daily_range(spark, log, tables, "2026-05-01", "2026-05-02")
    got = {r.user_id: (r.total_clicks, r.source_event_max_id, r.created_at)
           for r in sinks.read_stored(spark, f"{tables}/snapshots", DAY_SNAPSHOTS).collect()}
    assert got[5] == (1, 1, first)
    assert got[6][:2] == (1, 2) and got[6][2] != first
