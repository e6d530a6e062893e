"""Streaming jobs run to completion over a table folder.

Each job reads its source table as a stream (``availableNow``), runs the
micro-batches through its sink in a fresh folder under the session's shared
checkpoint folder, and returns the resulting table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans.common import Tables
from clicktide.session import configure, fresh_dir
from clicktide.streaming.counters import LinkCounterStream
from clicktide.streaming.ingest import ClickIngestStream
from clicktide.streaming.metrics import MetricStream
from clicktide.streaming.rollups import RollupStream
from clicktide.streaming.sinks import source_path


def _ingest(spark: SparkSession, root: str) -> ClickIngestStream:
    t = Tables(spark, root)
    job = ClickIngestStream(spark, lambda: t.link_catalog, t.click_log, fresh_dir(spark, "stream-ingest"))
    job.start(source_path(root, "track_requests")).awaitTermination()
    return job


def stream_ingest_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Events appended by continuous ingestion of the request table."""
    return _ingest(spark, root).appended_events()


def stream_ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Ingested and deduplicated requests per hour, counted while requests stream in."""
    return _ingest(spark, root).outcome_counts()


def stream_link_counters(spark: SparkSession, root: str) -> DataFrame:
    """Running click count per link over the click log read as a stream."""
    configure(spark)
    job = LinkCounterStream(spark, fresh_dir(spark, "stream-link-counts"))
    job.start(source_path(root, "click_log")).awaitTermination()
    return job.table()


def _rollups(spark: SparkSession, root: str, **tables: bool) -> RollupStream:
    configure(spark)
    job = RollupStream(spark, lambda: Tables(spark, root).click_log, fresh_dir(spark, "stream-rollups"), **tables)
    job.start(source_path(root, "click_log")).awaitTermination()
    return job


def stream_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly clicks and unique visitors per link, kept current over the click-log
    stream by computing the days of each batch again."""
    return _rollups(spark, root, daily=False).hourly_table()


def stream_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily owner rollups (and snapshots), kept current over the click-log stream
    by computing the days of each batch again."""
    return _rollups(spark, root, hourly=False).daily_table()


def stream_metric_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counters, gauges and trailing timings maintained over the metric stream."""
    configure(spark)
    job = MetricStream(spark, fresh_dir(spark, "stream-metrics"))
    job.start(source_path(root, "metric_samples")).awaitTermination()
    return job.report()
