"""Traffic analytics jobs over the stored click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import analytics as ops
from clicktide.operators import ingest
from clicktide.plans.common import Tables

HOST_SQL = """CASE WHEN contains(coalesce(referrer, ''), '://')
     THEN lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) ELSE 'direct' END"""
DAILY_SQL = """daily AS (SELECT user_id, CAST(event_time AS DATE) AS date, count(*) AS clicks FROM click_log GROUP BY ALL)"""

DEVICE_BROWSER_DAILY_SQL = """SELECT user_id, CAST(event_time AS DATE) AS date, device_type, browser_name,
       count(*) AS clicks, count(DISTINCT ip_address) AS unique_visitors
FROM click_log GROUP BY ALL"""

COUNTRY_DAILY_SQL = """SELECT user_id, CAST(event_time AS DATE) AS date, country_code,
       count(*) AS clicks, count(DISTINCT ip_address) AS unique_visitors
FROM click_log GROUP BY ALL"""

REFERRER_HOSTS_TOP_SQL = f"""SELECT user_id, host, clicks, rank FROM (
  SELECT user_id, host, clicks, row_number() OVER (PARTITION BY user_id ORDER BY clicks DESC, host) AS rank
  FROM (SELECT user_id, {HOST_SQL} AS host, count(*) AS clicks FROM click_log GROUP BY ALL))
WHERE rank <= 10"""

HOUR_OF_DAY_PROFILE_SQL = """SELECT user_id, hour_of_day, clicks, clicks / sum(clicks) OVER (PARTITION BY user_id) AS share
FROM (SELECT user_id, CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS clicks FROM click_log GROUP BY ALL)"""

RETURNING_VISITORS_SQL = """SELECT user_id, count(*) AS visitors, count(*) FILTER (WHERE days >= 2) AS returning,
       count(*) FILTER (WHERE days >= 2) / count(*) AS returning_share
FROM (SELECT user_id, ip_address, count(DISTINCT CAST(event_time AS DATE)) AS days FROM click_log GROUP BY ALL)
GROUP BY user_id"""

LATE_INGEST_DAILY_SQL = """SELECT CAST(event_time AS DATE) AS date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000) AS late_events,
       max((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM click_log GROUP BY 1"""

HOT_LINK_HOURS_SQL = """WITH per_link AS (
  SELECT date_trunc('hour', event_time) AS hour, link_id, count(*) AS n FROM click_log GROUP BY ALL)
SELECT hour, sum(n) OVER (PARTITION BY hour) AS clicks, link_id AS top_link_id, n AS top_clicks,
       n / sum(n) OVER (PARTITION BY hour) AS share
FROM per_link
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, link_id) = 1"""

ROLLING_7DAY_CLICKS_SQL = f"""WITH {DAILY_SQL}
SELECT d.user_id, d.date, d.clicks, sum(p.clicks) AS clicks_7d
FROM daily d JOIN daily p ON p.user_id = d.user_id AND p.date BETWEEN d.date - 6 AND d.date
GROUP BY d.user_id, d.date, d.clicks"""

TRAFFIC_SPIKE_FLAGS_SQL = f"""WITH {DAILY_SQL},
base AS (
  SELECT d.user_id, d.date, d.clicks, coalesce(sum(p.clicks), 0) AS s, coalesce(sum(p.clicks * p.clicks), 0) AS ss
  FROM daily d LEFT JOIN daily p ON p.user_id = d.user_id AND p.date BETWEEN d.date - 7 AND d.date - 1
  GROUP BY d.user_id, d.date, d.clicks)
SELECT user_id, date, clicks, CAST(s AS DOUBLE) / 7 AS baseline_mean,
       sqrt(CAST(7 * ss - s * s AS DOUBLE)) / 7 AS baseline_std,
       clicks > CAST(s AS DOUBLE) / 7 + 3 * (sqrt(CAST(7 * ss - s * s AS DOUBLE)) / 7) AND clicks >= 20 AS spike
FROM base"""

WEEK_OVER_WEEK_OWNER_SQL = """WITH weekly AS (
  SELECT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start, count(*) AS clicks
  FROM click_log GROUP BY ALL)
SELECT w.user_id, w.week_start, w.clicks, coalesce(p.clicks, 0) AS prev_clicks,
       CASE WHEN coalesce(p.clicks, 0) > 0 THEN (w.clicks - p.clicks) / p.clicks END AS growth
FROM weekly w LEFT JOIN weekly p ON p.user_id = w.user_id AND p.week_start = w.week_start - 7"""

NEW_VS_RETURNING_DAILY_SQL = """WITH visits AS (
  SELECT DISTINCT user_id, ip_address, CAST(event_time AS DATE) AS date FROM click_log),
marked AS (SELECT *, date = min(date) OVER (PARTITION BY user_id, ip_address) AS is_new FROM visits)
SELECT user_id, date, count(*) AS visitors, count(*) FILTER (WHERE is_new) AS new_visitors,
       count(*) FILTER (WHERE NOT is_new) AS returning_visitors
FROM marked GROUP BY user_id, date"""

LINK_FIRST_CLICK_SQL = """WITH clicks AS (
  SELECT link_id, count(*) AS n, min(event_time) AS first_click_at FROM click_log GROUP BY link_id)
SELECT l.id AS link_id, l.user_id, l.created_at, c.first_click_at, coalesce(c.n, 0) AS logged_clicks,
       (epoch_us(c.first_click_at) - epoch_us(l.created_at)) / 3600000000 AS hours_to_first_click
FROM link_catalog l LEFT JOIN clicks c ON c.link_id = l.id"""

APPROX_TOP_REFERRER_HOSTS_SQL = f"""SELECT host, count(*) AS approx_clicks FROM (SELECT {HOST_SQL} AS host FROM click_log)
GROUP BY host HAVING count(*) >= 0.01 * (SELECT count(*) FROM click_log)"""


def device_browser_daily(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and unique visitors per owner, day, stored device type and browser."""
    return ops.device_browser_daily(Tables(spark, root).click_log)


def country_daily(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and unique visitors per owner, day and stored country code."""
    return ops.country_daily(Tables(spark, root).click_log)


def referrer_hosts_top(spark: SparkSession, root: str) -> DataFrame:
    """Top ten referring hosts per owner."""
    return ops.referrer_hosts_top(Tables(spark, root).click_log).select("user_id", "host", "clicks", "rank")


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each owner's clicks per UTC hour of day."""
    return ops.hour_of_day_profile(Tables(spark, root).click_log)


def returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and returning visitors per owner."""
    return ops.returning_visitors(Tables(spark, root).click_log)


def late_ingest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Late-ingested clicks and the largest delay per event day."""
    return ops.late_ingest_daily(Tables(spark, root).click_log)


def hot_link_hours(spark: SparkSession, root: str) -> DataFrame:
    """Busiest link and its share per UTC hour."""
    return ops.hot_link_hours(Tables(spark, root).click_log)


def rolling_7day_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day click totals per owner and active day."""
    return ops.rolling_7day_clicks(Tables(spark, root).click_log)


def traffic_spike_flags(spark: SparkSession, root: str) -> DataFrame:
    """Owner-days far above the previous week's clicks."""
    return ops.traffic_spike_flags(Tables(spark, root).click_log)


def week_over_week_owner(spark: SparkSession, root: str) -> DataFrame:
    """Weekly clicks per owner against the week before."""
    return ops.week_over_week_owner(Tables(spark, root).click_log)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks and approximate unique visitors per owner."""
    return ops.approx_daily_visitors(Tables(spark, root).click_log)


def approx_hourly_click_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p95 of each owner's clicks per active hour."""
    return ops.approx_hourly_click_quantiles(Tables(spark, root).click_log)


def approx_top_referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts bringing at least one percent of all clicks."""
    return ops.top_referrer_hosts(Tables(spark, root).click_log)


def bot_traffic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Likely-automated visitor IPs scored from agents, click bursts and retries."""
    t = Tables(spark, root)
    enriched = ingest.enriched_requests(t.track_requests, t.link_catalog)
    return ops.bot_traffic_scores(t.click_log, enriched)


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and day: visitors, first-time visitors and returning visitors."""
    return ops.new_vs_returning_daily(Tables(spark, root).click_log)


def link_first_click(spark: SparkSession, root: str) -> DataFrame:
    """Per link: logged clicks and the time from creation to the first click."""
    t = Tables(spark, root)
    return ops.link_first_click(t.link_catalog, t.click_log)
