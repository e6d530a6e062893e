"""Service metrics from the stream of metric updates.

Updates are (seq, name, kind, value): a counter's value is a delta, a gauge's
value replaces the previous one, a timing is a duration in nanoseconds of
which the last 1,024 per name are averaged. One name (request timings)
carries most updates; every aggregate here combines map-side, and the
trailing window keeps at most 1,024 rows per name and input partition
before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.reports import top_per_group

TRAILING_TIMINGS = 1024
NANOS = 1_000_000_000


def metric_counters(samples: DataFrame) -> DataFrame:
    """Sum of deltas per counter name."""
    return samples.filter(F.col("kind") == "counter").groupBy("name").agg(F.sum("value").alias("total"))


def metric_gauges(samples: DataFrame) -> DataFrame:
    """Value of the latest update (highest seq) per gauge name."""
    return samples.filter(F.col("kind") == "gauge").groupBy("name").agg(F.max_by("value", "seq").alias("value"))


def trailing_timings(samples: DataFrame, n: int = TRAILING_TIMINGS) -> DataFrame:
    """The last n timings per name by seq."""
    timings = samples.filter(F.col("kind") == "timing")
    return top_per_group(timings, "name", [F.col("seq").desc()], n)


def metric_trailing_mean(samples: DataFrame, n: int = TRAILING_TIMINGS) -> DataFrame:
    """Mean in seconds of the last ``n`` timings per name, with the number used."""
    return trailing_timings(samples, n).groupBy("name").agg(
        (F.avg("value") / NANOS).alias("mean_seconds"), F.count("*").alias("samples")
    )


def metrics_report(samples: DataFrame) -> DataFrame:
    """One row per (name, kind): counter sum, last gauge, or trailing mean in seconds
    (named ``<name>_seconds``), with its text exposition line: exact integers for
    counters and gauges, six decimals for timings."""

    def rows(df: DataFrame, kind: str, value: str, pattern: str) -> DataFrame:
        line = F.format_string(pattern, "name", value)
        return df.select("name", F.lit(kind).alias("kind"), F.col(value).cast("double").alias("value"), line.alias("line"))

    timings = metric_trailing_mean(samples).withColumn("name", F.concat("name", F.lit("_seconds")))
    return (
        rows(metric_counters(samples), "counter", "total", "%s %d")
        .unionByName(rows(metric_gauges(samples), "gauge", "value", "%s %d"))
        .unionByName(rows(timings, "timing", "mean_seconds", "%s %.6f"))
    )


def exposition_text(report: DataFrame) -> DataFrame:
    """The report as exposition lines ('# TYPE' header then 'name value'), one row each,
    ordered by name; timings are exposed as gauges."""
    exposed = F.when(F.col("kind") == "timing", F.lit("gauge")).otherwise(F.col("kind"))
    return report.select(
        "name",
        F.concat(F.lit("# TYPE "), F.col("name"), F.lit(" "), exposed, F.lit("\n"), F.col("line")).alias("value"),
    ).orderBy("name", "value").select("value")


def latency_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p95 and p99 of all timings per name, in seconds, from a mergeable sketch."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    per = samples.filter(F.col("kind") == "timing").groupBy("name").agg(F.count("*").alias("samples"), q.alias("q"))
    return per.select(
        "name",
        "samples",
        (F.col("q")[0] / NANOS).alias("p50"),
        (F.col("q")[1] / NANOS).alias("p95"),
        (F.col("q")[2] / NANOS).alias("p99"),
    )
