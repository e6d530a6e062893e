"""Traffic analytics over the stored click log.

Everything is an aggregation with map-side partial aggregation; windows run
only over already-aggregated daily or weekly rows (one row per owner and day),
never over raw events, so a hot owner adds rows per day, not per click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.text import referrer_host
from clicktide.operators.reports import top_per_group
from clicktide.operators.rollups import event_day, event_hour

SECONDS = 1_000_000


def device_browser_daily(log: DataFrame) -> DataFrame:
    """Clicks and exact visitors per owner, UTC day, stored device type and browser."""
    return log.groupBy("user_id", event_day().alias("date"), "device_type", "browser_name").agg(
        F.count("*").alias("clicks"), F.count_distinct("ip_address").alias("unique_visitors")
    )


def country_daily(log: DataFrame) -> DataFrame:
    """Clicks and exact visitors per owner, UTC day and stored country code."""
    return log.groupBy("user_id", event_day().alias("date"), "country_code").agg(
        F.count("*").alias("clicks"), F.count_distinct("ip_address").alias("unique_visitors")
    )


def referrer_hosts_top(log: DataFrame, k: int = 10) -> DataFrame:
    """The k referring hosts with most clicks per owner, ties by host (byte order)."""
    counts = log.groupBy("user_id", referrer_host("referrer").alias("host")).agg(F.count("*").alias("clicks"))
    return top_per_group(counts, "user_id", [F.col("clicks").desc(), F.col("host")], k)


def hour_of_day_profile(log: DataFrame) -> DataFrame:
    """Each owner's clicks per UTC hour of day and their share of the owner's total."""
    counts = log.groupBy("user_id", F.hour("event_time").alias("hour_of_day")).agg(F.count("*").alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", F.col("clicks") / total)


def returning_visitors(log: DataFrame) -> DataFrame:
    """Per owner: distinct visitors, and those seen on two or more UTC dates."""
    per_visitor = log.groupBy("user_id", "ip_address").agg(F.count_distinct(event_day()).alias("days"))
    return per_visitor.groupBy("user_id").agg(
        F.count("*").alias("visitors"), F.count_if(F.col("days") >= 2).alias("returning")
    ).withColumn("returning_share", F.col("returning") / F.col("visitors"))


def late_ingest_daily(log: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: events, those ingested over an hour late, and the largest delay."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / SECONDS
    return log.groupBy(event_day().alias("date")).agg(
        F.count("*").alias("events"),
        F.count_if(delay > late_after_seconds).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


def hot_link_hours(log: DataFrame) -> DataFrame:
    """Per UTC hour: all clicks, the busiest link (ties to the lowest id) and its share."""
    per_link = log.groupBy(event_hour().alias("hour"), "link_id").agg(F.count("*").alias("n"))
    per_hour = per_link.groupBy("hour").agg(
        F.sum("n").alias("clicks"),
        F.min(F.struct((-F.col("n")).alias("neg"), "link_id")).alias("top"),
    )
    return per_hour.select(
        "hour", "clicks", F.col("top.link_id").alias("top_link_id"), (-F.col("top.neg")).alias("top_clicks"),
        ((-F.col("top.neg")) / F.col("clicks")).alias("share"),
    )


def daily_clicks(log: DataFrame) -> DataFrame:
    """Clicks per owner and UTC day."""
    return log.groupBy("user_id", event_day().alias("date")).agg(F.count("*").alias("clicks"))


def rolling_7day_clicks(log: DataFrame) -> DataFrame:
    """Clicks of each active day and of the seven calendar days ending on it."""
    daily = daily_clicks(log).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("user_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select("user_id", "date", "clicks", F.sum("clicks").over(w).alias("clicks_7d"))


def traffic_spike_flags(log: DataFrame, min_clicks: int = 20, sigmas: int = 3) -> DataFrame:
    """Owner-days far above the previous seven calendar days (missing days count 0).

    The baseline's population deviation comes from integer sums,
    sqrt(7*sum(x^2) - sum(x)^2) / 7, so it is exact up to one rounding.
    """
    daily = daily_clicks(log).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("user_id").orderBy("_d").rangeBetween(-7, -1)
    s = F.coalesce(F.sum("clicks").over(w), F.lit(0))
    ss = F.coalesce(F.sum(F.col("clicks") * F.col("clicks")).over(w), F.lit(0))
    with_base = daily.select(
        "user_id", "date", "clicks",
        (s / 7.0).alias("baseline_mean"),
        (F.sqrt((7 * ss - s * s).cast("double")) / 7.0).alias("baseline_std"),
    )
    spike = (F.col("clicks") > F.col("baseline_mean") + sigmas * F.col("baseline_std")) & (F.col("clicks") >= min_clicks)
    return with_base.withColumn("spike", spike)


def week_over_week_owner(log: DataFrame) -> DataFrame:
    """Clicks per owner and Monday-started UTC week against the week before."""
    weekly = log.groupBy("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week_start")).agg(
        F.count("*").alias("clicks")
    )
    prev = weekly.select("user_id", F.date_add("week_start", 7).alias("week_start"), F.col("clicks").alias("prev"))
    joined = weekly.join(prev, ["user_id", "week_start"], "left")
    p = F.coalesce("prev", F.lit(0))
    return joined.select(
        "user_id", "week_start", "clicks", p.alias("prev_clicks"),
        F.when(p > 0, (F.col("clicks") - p) / p).alias("growth"),
    )


def approx_daily_visitors(log: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Daily clicks (exact) and HyperLogLog++ visitors per owner; sketches merge map-side.

    rsd 0.015 gives 2^13 registers per owner-day: a 5% error is over four
    standard errors, and small counts use linear counting, which is tighter.
    """
    return log.groupBy("user_id", event_day().alias("date")).agg(
        F.count("*").alias("total_clicks"), F.approx_count_distinct("ip_address", rsd).alias("approx_visitors")
    )


def approx_hourly_click_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p95 of each owner's clicks per active hour."""
    hourly = log.groupBy("user_id", event_hour().alias("hour")).agg(F.count("*").alias("n"))
    per = hourly.groupBy("user_id").agg(
        F.count("*").alias("hours"), F.percentile_approx("n", [0.5, 0.95], accuracy).alias("q")
    )
    return per.select("user_id", "hours", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def top_referrer_hosts(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hosts bringing at least ``min_share`` of all clicks, with their counts.

    Host counts combine map-side (one row per host and partition); the total
    is a scalar subquery, so nothing is collected to the driver.
    """
    counts = log.groupBy(referrer_host("referrer").alias("host")).agg(F.count("*").alias("approx_clicks"))
    total = log.select(F.count("*")).scalar()
    return counts.filter(F.col("approx_clicks") >= F.lit(min_share) * total)


# Lower-case user-agent fragments of crawlers, scripts and automation tools.
BOT_AGENT_MARKERS = (
    "bot", "crawl", "spider", "slurp", "curl", "wget", "python", "httpclient", "okhttp", "java/",
    "go-http-client", "headless", "phantomjs", "scrapy", "libwww", "axios", "node-fetch",
)


def bot_traffic_scores(log: DataFrame, enriched_requests: DataFrame, burst_per_minute: int = 30) -> DataFrame:
    """Score each visitor IP of the log or of the admitted requests as likely automated
    traffic, from three signals:

    * agent: share of its clicks and requests whose agent names a crawler or tool;
    * timing: its busiest UTC minute in either table, relative to ``burst_per_minute``;
    * retries: share of its admitted requests that repeated an idempotency key.

    score = 0.5 * agent + 0.25 * min(1, burst) + 0.25 * retries; likely_bot when score >= 0.5.
    Everything is aggregated by IP (one may carry a third of all rows; partial
    aggregation keeps that off a single task).
    """
    ua = F.lower(F.col("user_agent"))
    botlike = F.lit(False)
    for marker in BOT_AGENT_MARKERS:
        botlike = botlike | ua.contains(marker)
    sent = enriched_requests.select("ip_address", "user_agent", "event_time", "request_id", "idempotency_key").distinct()
    seen = log.select("ip_address", "user_agent", "event_time", F.lit(True).alias("logged")).unionByName(
        sent.select("ip_address", "user_agent", "event_time", F.lit(False).alias("logged"))
    )
    # One row per visitor, minute and agent: what the shares, peaks and agent counts need.
    by_minute = seen.groupBy("ip_address", F.date_trunc("minute", "event_time").alias("m"), "user_agent").agg(
        F.count_if("logged").alias("clicks"), F.count_if(~F.col("logged")).alias("sent")
    )
    per_minute = by_minute.groupBy("ip_address", "m").agg(
        F.sum("clicks").alias("clicks"), F.sum("sent").alias("sent"),
        F.sum(F.when(botlike, F.col("clicks") + F.col("sent")).otherwise(0)).alias("botlike"),
    )
    per_ip = per_minute.groupBy("ip_address").agg(
        F.sum("clicks").alias("clicks"),
        (F.sum("botlike") / F.sum(F.col("clicks") + F.col("sent"))).alias("bot_agent_share"),
        F.max(F.greatest("clicks", "sent")).alias("peak_clicks_per_minute"),
    )
    agents = by_minute.groupBy("ip_address").agg(F.count_distinct("user_agent").alias("agents"))
    retries = sent.groupBy("ip_address").agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("idempotency_key").alias("_keys")
    ).select("ip_address", "requests", (1 - F.col("_keys") / F.col("requests")).alias("retry_share"))
    joined = per_ip.join(agents, "ip_address").join(retries, "ip_address", "left")
    burst_score = F.least(F.lit(1.0), F.col("peak_clicks_per_minute") / F.lit(float(burst_per_minute)))
    score = 0.5 * F.col("bot_agent_share") + 0.25 * burst_score + 0.25 * F.coalesce("retry_share", F.lit(0.0))
    return joined.select(
        "ip_address", "clicks", F.coalesce("requests", F.lit(0)).alias("requests"), "agents",
        "bot_agent_share", "peak_clicks_per_minute",
        F.coalesce("retry_share", F.lit(0.0)).alias("retry_share"),
        score.alias("score"), (score >= 0.5).alias("likely_bot"),
    )


def new_vs_returning_daily(log: DataFrame) -> DataFrame:
    """Per owner and UTC day: visitors, those seen by this owner for the first time that
    day, and the rest. Visits are first reduced to one row per (owner, visitor, day);
    the first-day window then runs over a visitor's days only."""
    visits = log.groupBy("user_id", "ip_address", event_day().alias("date")).agg(F.count("*").alias("_n"))
    first = F.min("date").over(Window.partitionBy("user_id", "ip_address"))
    per = visits.withColumn("_new", F.col("date") == first).groupBy("user_id", "date").agg(
        F.count("*").alias("visitors"), F.count_if("_new").alias("new_visitors")
    )
    return per.withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))


def link_first_click(links: DataFrame, log: DataFrame) -> DataFrame:
    """Per stored link: logged clicks, the first click's time and the hours from the
    link's creation to it (NULL without clicks)."""
    clicks = log.groupBy("link_id").agg(F.count("*").alias("logged_clicks"), F.min("event_time").alias("first_click_at"))
    joined = links.select(F.col("id").alias("link_id"), "user_id", "created_at").join(clicks, "link_id", "left")
    hours = (F.unix_micros("first_click_at") - F.unix_micros("created_at")) / (3600 * SECONDS)
    return joined.select(
        "link_id", "user_id", "created_at", "first_click_at",
        F.coalesce("logged_clicks", F.lit(0)).alias("logged_clicks"), hours.alias("hours_to_first_click"),
    )
