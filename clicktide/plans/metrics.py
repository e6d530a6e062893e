"""Metric jobs over the service's metric updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import metrics as ops
from clicktide.plans.common import Tables

METRIC_COUNTERS_SQL = """SELECT name, sum(value) AS total FROM metric_samples WHERE kind = 'counter' GROUP BY name"""

METRIC_GAUGES_SQL = """SELECT name, arg_max(value, seq) AS value FROM metric_samples WHERE kind = 'gauge' GROUP BY name"""

TRAILING_SQL = """
last_timings AS (
  SELECT name, avg(value) / 1e9 AS mean_seconds, count(*) AS samples FROM (
    SELECT * FROM metric_samples WHERE kind = 'timing'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) <= 1024)
  GROUP BY name)"""

METRIC_TRAILING_MEAN_SQL = f"WITH {TRAILING_SQL} SELECT name, mean_seconds, samples FROM last_timings"

METRICS_REPORT_SQL = f"""WITH {TRAILING_SQL},
rows AS (
  SELECT name, 'counter' AS kind, CAST(sum(value) AS DOUBLE) AS value FROM metric_samples
  WHERE kind = 'counter' GROUP BY name
  UNION ALL
  SELECT name, 'gauge', CAST(arg_max(value, seq) AS DOUBLE) FROM metric_samples
  WHERE kind = 'gauge' GROUP BY name
  UNION ALL
  SELECT name || '_seconds', 'timing', mean_seconds FROM last_timings)
SELECT name, kind, value,
       CASE WHEN kind = 'timing' THEN printf('%s %.6f', name, value)
            ELSE printf('%s %d', name, CAST(value AS BIGINT)) END AS line
FROM rows"""


def metric_counters(spark: SparkSession, root: str) -> DataFrame:
    """Sum of deltas per counter name."""
    return ops.metric_counters(Tables(spark, root).metric_samples)


def metric_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Latest value per gauge name."""
    return ops.metric_gauges(Tables(spark, root).metric_samples)


def metric_trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the last 1,024 timings per name, in seconds."""
    return ops.metric_trailing_mean(Tables(spark, root).metric_samples)


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Counters, gauges and trailing timings with their exposition lines."""
    return ops.metrics_report(Tables(spark, root).metric_samples)


def approx_request_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 of every timing metric over all samples, in seconds."""
    return ops.latency_quantiles(Tables(spark, root).metric_samples)
