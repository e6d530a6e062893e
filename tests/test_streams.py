"""Streams end equal to their batch jobs, whatever the micro-batch split, across a
stop and restart from the checkpoint, and when a micro-batch is replayed."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicktide.operators import ingest as ingest_ops
from clicktide.operators import metrics as metric_ops
from clicktide.operators import rollups as rollup_ops
from clicktide.plans import streams
from clicktide.plans.common import Tables
from clicktide.schemas import CLICK_LOG
from clicktide.streaming.counters import LinkCounterStream
from clicktide.streaming.ingest import ClickIngestStream
from clicktide.streaming.metrics import MetricStream
from clicktide.streaming.rollups import RollupStream
from conftest import data_root
from oracle import spark_rows


def _split(src, out_dir, order, parts):
    """Write the table as ``parts`` files in ``order``; return the file paths."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(out_dir)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, live_dir, upto):
    """Make the first ``upto`` files visible in the folder the stream watches."""
    os.makedirs(live_dir, exist_ok=True)
    for p in paths[:upto]:
        target = f"{live_dir}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)


def _same(a, b, drop=()):
    ca, ra = spark_rows(a, drop)
    cb, rb = spark_rows(b, drop)
    assert ca == cb
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_ingest_stream_matches_batch_across_restart(spark, scratch, table_set):
    root = data_root(table_set)
    t = Tables(spark, root)
    paths = _split(f"{root}/track_requests.parquet", f"{scratch}/parts", "request_id", 5)
    live = f"{scratch}/live"
    job = ClickIngestStream(spark, t.link_catalog, t.click_log, f"{scratch}/out")
    _stage(paths, live, 2)
    job.start(live, max_files_per_trigger=1).awaitTermination()
    # A stopped query resumes from its checkpoint with the files that arrived since.
    _stage(paths, live, 5)
    job = ClickIngestStream(spark, t.link_catalog, t.click_log, f"{scratch}/out")
    job.start(live, max_files_per_trigger=2).awaitTermination()

    enriched = ingest_ops.enriched_requests(t.track_requests, t.link_catalog)
    fresh = ingest_ops.new_events(enriched, t.click_log)
    _same(job.appended_events(), fresh, drop=("ingested_at",))
    _same(job.outcome_counts(), ingest_ops.ingest_outcomes(enriched, fresh))
    _same(job.link_counters(t.link_catalog), ingest_ops.advance_link_counters(t.link_catalog, fresh))
    batches = {r.batch_id for r in job.events.read().select("batch_id").distinct().collect()}
    assert len(batches) >= 3


def test_replayed_ingest_batch_changes_nothing(spark, scratch):
    root = data_root("sf0.01")
    t = Tables(spark, root)
    job = ClickIngestStream(spark, t.link_catalog, t.click_log, f"{scratch}/out")
    batch = t.track_requests
    job.process(batch, 0)
    first = sorted(spark_rows(job.appended_events(), ("ingested_at",))[1], key=repr)
    job.process(batch, 0)
    again = sorted(spark_rows(job.appended_events(), ("ingested_at",))[1], key=repr)
    assert again == first and len(first) > 0
    job.process(batch, 1)
    assert job.events.of(1).count() == 0
    assert job.outcomes.of(1).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_rollup_stream_matches_batch_across_restart(spark, scratch, table_set):
    root = data_root(table_set)
    log = Tables(spark, root).click_log
    paths = _split(f"{root}/click_log.parquet", f"{scratch}/parts", "id", 4)
    live = f"{scratch}/live"
    _stage(paths, live, 2)
    job = RollupStream(spark, log, f"{scratch}/out")
    job.start(live, max_files_per_trigger=1).awaitTermination()
    _stage(paths, live, 4)
    job = RollupStream(spark, log, f"{scratch}/out")
    job.start(live, max_files_per_trigger=1).awaitTermination()
    _same(job.hourly_table(), rollup_ops.hourly_link_rollup(log), drop=("updated_at",))
    _same(job.daily_table(), rollup_ops.daily_owner_rollup(log), drop=("updated_at",))
    _same(job.snapshot_table(), rollup_ops.daily_snapshot_rollup(log), drop=("created_at",))


def test_link_counter_stream_matches_batch(spark, scratch):
    root = data_root("odd")
    log = Tables(spark, root).click_log
    paths = _split(f"{root}/click_log.parquet", f"{scratch}/parts", "id", 3)
    live = f"{scratch}/live"
    _stage(paths, live, 1)
    job = LinkCounterStream(spark, f"{scratch}/out")
    job.start(live, max_files_per_trigger=1).awaitTermination()
    _stage(paths, live, 3)
    job = LinkCounterStream(spark, f"{scratch}/out")
    job.start(live, max_files_per_trigger=1).awaitTermination()
    want = log.groupBy("link_id").count().withColumnRenamed("count", "clicks")
    _same(job.table(), want)


def test_metric_stream_matches_report(spark, scratch):
    root = data_root("sf0.01")
    samples = Tables(spark, root).metric_samples
    paths = _split(f"{root}/metric_samples.parquet", f"{scratch}/parts", "seq", 4)
    live = f"{scratch}/live"
    _stage(paths, live, 3)
    job = MetricStream(spark, f"{scratch}/out")
    job.start(live, max_files_per_trigger=1).awaitTermination()
    _stage(paths, live, 4)
    job = MetricStream(spark, f"{scratch}/out")
    job.start(live, max_files_per_trigger=1).awaitTermination()
    _same(job.report(), metric_ops.metrics_report(samples).drop("line"))


def test_ingest_with_bucketed_key_index(spark, scratch):
    from clicktide.sources.key_index import KeyIndex

    root = data_root("odd")
    t = Tables(spark, root)
    index = KeyIndex(spark, f"{scratch}/keys", buckets=8, compact_every=1)
    index.load_log(t.click_log)
    paths = _split(f"{root}/track_requests.parquet", f"{scratch}/parts", "request_id", 3)
    live = f"{scratch}/live"
    _stage(paths, live, 3)
    job = ClickIngestStream(spark, t.link_catalog, t.click_log, f"{scratch}/out", key_index=index)
    job.start(live, max_files_per_trigger=1).awaitTermination()
    batch = list(range(3))
    replay = job.events.of(batch[-1]).count()
    job.process(spark.read.parquet(paths[-1]), batch[-1])
    assert job.events.of(batch[-1]).count() == replay
    enriched = ingest_ops.enriched_requests(t.track_requests, t.link_catalog)
    fresh = ingest_ops.new_events(enriched, t.click_log)
    _same(job.appended_events(), fresh, drop=("ingested_at",))
    assert index.keys_except(10).count() == t.click_log.count() + fresh.count()
    assert index._compactions() == [1, 2]


def test_key_index_join_reads_buckets_without_exchange(spark, scratch):
    from clicktide.sources.key_index import KeyIndex

    t = Tables(spark, data_root("sf0.01"))
    index = KeyIndex(spark, f"{scratch}/keys", buckets=8)
    index.load_log(t.click_log)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        enriched = ingest_ops.enriched_requests(t.track_requests, t.link_catalog)
        plan = ingest_ops.new_events(enriched, index.keys_except(0))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Bucketed: true" in plan
    anti = plan[plan.index("LeftAnti"):]
    index_scan = anti[anti.rindex("FileScan"):]
    assert "Exchange" not in index_scan


def _click(i, ip, when):
    # A made-up stored click.
    return (i, f"key-{i}", 5, 50, "", "ua", ip, "US", "desktop", "Other", when, when)


def test_late_clicks_count_with_their_visitors(spark, scratch):
    day = dt.datetime(2026, 5, 20, 9, 30)
    late = day - dt.timedelta(days=10)
    live = f"{scratch}/live"
    batches = [[_click(1, "a", late), _click(2, "a", day)], [_click(3, "b", day + dt.timedelta(days=400))], [_click(4, "b", late), _click(5, "a", late)]]
    for rows in batches:
        spark.createDataFrame(rows, CLICK_LOG).coalesce(1).write.mode("append").parquet(live)
        # Every run is a restart from the checkpoint; the last one has an hour and a day to repair.
        job = RollupStream(spark, lambda: spark.read.schema(CLICK_LOG).parquet(live), f"{scratch}/out")
        job.start(live).awaitTermination()
    daily = {r.date: (r.total_clicks, r.unique_visitors) for r in job.daily_table().collect()}
    assert daily == {late.date(): (3, 2), day.date(): (1, 1), (day + dt.timedelta(days=400)).date(): (1, 1)}
    log = spark.read.parquet(live)
    _same(job.hourly_table(), rollup_ops.hourly_link_rollup(log), drop=("updated_at",))
    _same(job.snapshot_table(), rollup_ops.daily_snapshot_rollup(log), drop=("created_at",))
    before = [spark_rows(t) for t in (job.hourly_table(), job.daily_table(), job.snapshot_table())]
    job.start(live).awaitTermination()
    assert before == [spark_rows(t) for t in (job.hourly_table(), job.daily_table(), job.snapshot_table())]


def test_each_stored_day_is_one_file(spark, scratch):
    day = dt.datetime(2026, 5, 20, 9, 30)
    rows = [_click(i, "abc"[i % 3], day + dt.timedelta(days=i % 5)) for i in range(400)]
    users = F.when(F.col("id") % 7 > 0, F.col("id") % 40)
    once = spark.createDataFrame(rows, CLICK_LOG).withColumn("user_id", users)
    # Owners may be missing and events may come twice.
    log = once.unionByName(once.filter("id < 50"))
    job = RollupStream(spark, log, f"{scratch}/out")
    for batch in range(2):
        job.process(log, batch)
        for table in (job.hourly_table(), job.daily_table(), job.snapshot_table()):
            assert len(table.inputFiles()) == 5
    _same(job.hourly_table(), rollup_ops.hourly_link_rollup(log), drop=("updated_at",))
    _same(job.daily_table(), rollup_ops.daily_owner_rollup(log), drop=("updated_at",))
    _same(job.snapshot_table(), rollup_ops.daily_snapshot_rollup(log), drop=("created_at",))


def test_days_before_the_retained_log_stay_as_stored(spark, scratch):
    day = dt.datetime(2026, 5, 20, 9, 30)
    first = spark.createDataFrame([_click(1, "a", day), _click(2, "b", day)], CLICK_LOG)
    RollupStream(spark, first, f"{scratch}/out").process(first, 0)
    left = spark.createDataFrame([_click(3, "a", day)], CLICK_LOG)
    job = RollupStream(spark, left, f"{scratch}/out", retained_from=lambda: dt.date(2026, 5, 21))
    job.process(left, 1)
    assert [r.total_clicks for r in job.daily_table().collect()] == [2]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_stream_jobs_equal_their_batch_jobs(spark, table_set):
    root = data_root(table_set)
    t = Tables(spark, root)
    _same(streams.stream_daily_stats(spark, root), rollup_ops.daily_owner_rollup(t.click_log), drop=("updated_at",))
    _same(streams.stream_hourly_stats(spark, root), rollup_ops.hourly_link_rollup(t.click_log), drop=("updated_at",))
    _same(streams.stream_link_counters(spark, root), t.click_log.groupBy("link_id").agg(F.count("*").alias("clicks")))
    _same(streams.stream_metric_counters(spark, root), metric_ops.metrics_report(t.metric_samples).drop("line"))
    enriched = ingest_ops.enriched_requests(t.track_requests, t.link_catalog)
    fresh = ingest_ops.new_events(enriched, t.click_log)
    _same(streams.stream_ingest_clicks(spark, root), fresh, drop=("ingested_at",))
    _same(streams.stream_ingest_outcomes(spark, root), ingest_ops.ingest_outcomes(enriched, fresh))


def test_folded_table_compaction_is_replay_safe(spark, scratch):
    from pyspark.sql.types import LongType, StructField, StructType

    from clicktide.streaming.sinks import FoldedTable

    schema = StructType([StructField("k", LongType()), StructField("n", LongType()), StructField("m", LongType())])
    table = FoldedTable(spark, f"{scratch}/t", schema, ["k"], {"n": "sum", "m": "max"}, every=2)
    batches = [[(1, 1, 5), (2, 1, 1)], [(1, 2, 3)], [(2, 4, 9), (3, 1, 1)], [(1, 1, 7)], [(3, 2, 0)]]
    for batch_id, rows in enumerate(batches):
        table.write(spark.createDataFrame(rows, schema), batch_id)
        if batch_id == 2:
            # The batch that compacted is delivered again.
            table.write(spark.createDataFrame(rows, schema), batch_id)
    got = {r.k: (r.n, r.m) for r in table.current().collect()}
    assert got == {1: (4, 7), 2: (5, 9), 3: (3, 1)}
    assert sorted(r.upto for r in table._compacted().select("upto").distinct().collect()) == [2, 4]


@pytest.mark.parametrize("parts", [1, 4])
def test_clicks_count_from_the_time_their_link_exists(spark, scratch, parts):
    """Links are published while requests arrive; the batch split makes no difference."""
    t = Tables(spark, data_root("odd"))
    # Creation times made up for the test, spread over the days of the requests.
    created = F.lit("2026-05-30 00:00:00+00:00").cast("timestamp") + F.make_dt_interval(hours=(F.col("id") % 150).cast("int"))
    links = t.link_catalog.withColumn("live_from", created)
    step = -(-t.track_requests.agg(F.max("request_id") - F.min("request_id") + 1).first()[0] // parts)
    first = t.track_requests.agg(F.min("request_id")).first()[0]
    job = ClickIngestStream(spark, lambda: spark.read.parquet(f"{scratch}/links"), t.click_log, f"{scratch}/out")
    shown = "1970-01-01"
    for part in range(parts):
        batch = t.track_requests.filter(F.col("request_id").between(first + part * step, first + (part + 1) * step - 1))
        until = str(max(batch.agg(F.max("request_time")).first()[0], dt.datetime.fromisoformat(shown)))
        links.filter((F.col("live_from") > shown) & (F.col("live_from") <= until)).write.mode("append").parquet(f"{scratch}/links")
        shown = until
        job.process(batch, part)

    early = ingest_ops.enriched_requests(t.track_requests, t.link_catalog)
    lives = links.select(F.col("id").alias("link_id"), "live_from")
    admitted = early.join(lives, "link_id").filter("event_time >= live_from").drop("live_from")
    want = ingest_ops.new_events(admitted, t.click_log)
    _same(job.appended_events(), want, drop=("ingested_at",))
    assert 0 < want.count() < ingest_ops.new_events(early, t.click_log).count()
