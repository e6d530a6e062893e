"""Rollup jobs over the stored click log: hourly per link, daily per owner, snapshots.

``plans.batch_jobs`` persists them (upsert, audit row, retention); the jobs
here return the freshly computed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import rollups as ops
from clicktide.plans.common import Tables

OWNER_DAY_SQL = """
per_link AS (
  SELECT user_id, CAST(event_time AS DATE) AS date, link_id, count(*) AS n
  FROM click_log GROUP BY ALL),
top AS (
  SELECT * FROM per_link
  QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY n DESC, link_id) = 1),
totals AS (
  SELECT user_id, CAST(event_time AS DATE) AS date, count(*) AS total_clicks,
         count(DISTINCT ip_address) AS unique_visitors, max(id) AS max_id
  FROM click_log GROUP BY ALL),
owner_day AS (
  SELECT t.*, top.link_id AS top_link_id, top.n AS top_link_clicks
  FROM totals t JOIN top USING (user_id, date))"""

DAILY_OWNER_ROLLUP_SQL = f"""WITH {OWNER_DAY_SQL}
SELECT user_id, date, total_clicks, unique_visitors, top_link_id, top_link_clicks, now() AS updated_at
FROM owner_day"""

DAILY_SNAPSHOT_ROLLUP_SQL = f"""WITH {OWNER_DAY_SQL}
SELECT user_id, date AS snapshot_date, total_clicks, unique_visitors, top_link_id,
       max_id AS source_event_max_id, now() AS created_at
FROM owner_day"""

DAILY_TOP_LINK_SQL = f"""WITH {OWNER_DAY_SQL}
SELECT user_id, date, link_id, n AS link_clicks FROM top"""

HOURLY_SQL = """
hourly AS (
  SELECT min(user_id) AS user_id, link_id, date_trunc('hour', event_time) AS hour,
         count(*) AS click_count, count(DISTINCT ip_address) AS unique_visitors
  FROM click_log GROUP BY link_id, date_trunc('hour', event_time))"""

HOURLY_LINK_ROLLUP_SQL = f"""WITH {HOURLY_SQL}
SELECT user_id, link_id, hour, click_count, unique_visitors, now() AS updated_at FROM hourly"""

ROLLUP_CONSISTENCY_CHECK_SQL = f"""WITH {HOURLY_SQL}, {OWNER_DAY_SQL},
by_day AS (
  SELECT user_id, CAST(hour AS DATE) AS date, sum(click_count) AS hourly_clicks,
         max(unique_visitors) AS max_link_visitors
  FROM hourly GROUP BY ALL)
SELECT user_id, date, b.hourly_clicks, o.total_clicks AS daily_clicks, b.max_link_visitors,
       o.unique_visitors AS daily_visitors,
       coalesce(b.hourly_clicks = o.total_clicks AND b.max_link_visitors <= o.unique_visitors
                AND o.unique_visitors <= o.total_clicks, false) AS consistent
FROM by_day b FULL JOIN owner_day o USING (user_id, date)"""

# The window selected by the clicks_in_window job (UTC, half-open).
WINDOW_START = "2026-05-01 00:00:00"
WINDOW_END = "2026-05-08 00:00:00"

CLICKS_IN_WINDOW_SQL = f"""SELECT * FROM click_log
WHERE event_time >= TIMESTAMPTZ '{WINDOW_START}+00' AND event_time < TIMESTAMPTZ '{WINDOW_END}+00'"""


def hourly_link_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per link and UTC hour: clicks and exact unique visitors."""
    return ops.hourly_link_rollup(Tables(spark, root).click_log)


def daily_owner_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and UTC day: clicks, exact unique visitors and the top link with its clicks."""
    return ops.daily_owner_rollup(Tables(spark, root).click_log)


def daily_snapshot_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup plus the highest event id that fed each owner-day."""
    return ops.daily_snapshot_rollup(Tables(spark, root).click_log)


def daily_top_link(spark: SparkSession, root: str) -> DataFrame:
    """Most-clicked link per owner and day, ties to the lowest link id."""
    return ops.daily_top_link(Tables(spark, root).click_log)


def rollup_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and daily rollups of the same log compared per owner and day."""
    log = Tables(spark, root).click_log
    return ops.rollup_consistency(ops.hourly_link_rollup(log), ops.daily_owner_rollup(log))


def clicks_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Stored events of the first week of May 2026 (UTC, half-open)."""
    return ops.clicks_in_window(Tables(spark, root).click_log, WINDOW_START, WINDOW_END)
