"""Hourly and daily rollups of the click log.

Distinct visitor counts are exact and come from raw events, never from
summing hourly or per-link counts. Both rollups are plain aggregations with
map-side partial aggregation: a hot owner or link is combined per input
partition before the shuffle, so no single task receives its raw events.

The daily rollup answers three questions from one scan with grouping sets:
per-link counts (for totals and the top link) and per-IP rows (for exact
distinct visitors) come out of one Expand + aggregate, and a second
aggregate per owner-day folds them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_day(col: str = "event_time"):
    """UTC date of an event time column."""
    return F.to_date(col)


def event_hour(col: str = "event_time"):
    """Start of the UTC hour of an event time column."""
    return F.date_trunc("hour", col)


def owner_day_aggregates(log: DataFrame) -> DataFrame:
    """Per owner and UTC day: total_clicks, unique_visitors, top_link_id,
    top_link_clicks (ties to the lowest link id) and max_event_id."""
    base = log.select("user_id", event_day().alias("date"), "link_id", "ip_address", "id")
    per = base.groupingSets(
        [["user_id", "date", "link_id"], ["user_id", "date", "ip_address"]],
        "user_id", "date", "link_id", "ip_address",
    ).agg(
        F.count("*").alias("n"),
        F.max("id").alias("max_id"),
        F.grouping_id().alias("g"),
    )
    per_link = F.col("g") == 1  # ip_address rolled up: one row per link
    per_ip = F.col("g") == 2  # link_id rolled up: one row per visitor
    folded = per.groupBy("user_id", "date").agg(
        F.sum(F.when(per_link, F.col("n"))).alias("total_clicks"),
        F.count(F.when(per_ip & F.col("ip_address").isNotNull(), F.lit(1))).alias("unique_visitors"),
        F.min(F.when(per_link, F.struct((-F.col("n")).alias("neg"), F.col("link_id")))).alias("top"),
        F.max(F.when(per_link, F.col("max_id"))).alias("max_event_id"),
    )
    return folded.select(
        "user_id",
        "date",
        "total_clicks",
        "unique_visitors",
        F.col("top.link_id").alias("top_link_id"),
        (-F.col("top.neg")).alias("top_link_clicks"),
        "max_event_id",
    )


def as_daily_rows(agg: DataFrame) -> DataFrame:
    """Rows of the daily table from ``owner_day_aggregates``."""
    return agg.select(
        "user_id", "date", "total_clicks", "unique_visitors", "top_link_id", "top_link_clicks",
        F.current_timestamp().alias("updated_at"),
    )


def as_snapshot_rows(agg: DataFrame) -> DataFrame:
    """Rows of the snapshot table from ``owner_day_aggregates``."""
    return agg.select(
        "user_id",
        F.col("date").alias("snapshot_date"),
        "total_clicks",
        "unique_visitors",
        "top_link_id",
        F.col("max_event_id").alias("source_event_max_id"),
        F.current_timestamp().alias("created_at"),
    )


def daily_owner_rollup(log: DataFrame) -> DataFrame:
    """Daily table rows: clicks, exact visitors and top link per owner and UTC day."""
    return as_daily_rows(owner_day_aggregates(log))


def daily_snapshot_rollup(log: DataFrame) -> DataFrame:
    """Snapshot rows: the daily rollup plus the highest event id per owner-day."""
    return as_snapshot_rows(owner_day_aggregates(log))


def daily_top_link(log: DataFrame) -> DataFrame:
    """Most-clicked link per owner and day; ties go to the lowest link id."""
    counts = log.groupBy("user_id", event_day().alias("date"), "link_id").agg(F.count("*").alias("n"))
    top = counts.groupBy("user_id", "date").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("link_id"))).alias("top")
    )
    return top.select("user_id", "date", F.col("top.link_id").alias("link_id"), (-F.col("top.neg")).alias("link_clicks"))


def hourly_link_rollup(log: DataFrame) -> DataFrame:
    """Per link and UTC hour: click_count and exact unique visitors; empty hours have no row."""
    return log.groupBy("link_id", event_hour().alias("hour")).agg(
        F.min("user_id").alias("user_id"),
        F.count("*").alias("click_count"),
        F.count_distinct("ip_address").alias("unique_visitors"),
    ).select(
        "user_id", "link_id", "hour", "click_count", "unique_visitors",
        F.current_timestamp().alias("updated_at"),
    )


def rollup_consistency(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Hourly and daily rollups of the same log, compared per owner and day."""
    by_day = hourly.groupBy("user_id", F.to_date("hour").alias("date")).agg(
        F.sum("click_count").alias("hourly_clicks"),
        F.max("unique_visitors").alias("max_link_visitors"),
    )
    d = daily.select(
        "user_id", "date",
        F.col("total_clicks").alias("daily_clicks"),
        F.col("unique_visitors").alias("daily_visitors"),
    )
    joined = by_day.join(d, ["user_id", "date"], "full")
    consistent = (
        (F.col("hourly_clicks") == F.col("daily_clicks"))
        & (F.col("max_link_visitors") <= F.col("daily_visitors"))
        & (F.col("daily_visitors") <= F.col("daily_clicks"))
    )
    return joined.select(
        "user_id", "date", "hourly_clicks", "daily_clicks", "max_link_visitors", "daily_visitors",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def clicks_in_window(log: DataFrame, start, end) -> DataFrame:
    """Events with start <= event_time < end (UTC), filtered on event time only.

    When the log carries its ``event_date`` partition column the same bounds
    are applied to it as well, so partitions outside the window are pruned.
    """
    cond = (F.col("event_time") >= F.lit(start).cast("timestamp")) & (
        F.col("event_time") < F.lit(end).cast("timestamp")
    )
    if "event_date" in log.columns:
        cond = cond & F.col("event_date").between(
            F.to_date(F.lit(start).cast("timestamp")), F.to_date(F.lit(end).cast("timestamp"))
        )
    return log.filter(cond)
