"""Repair and upkeep jobs: upsert, audit, retention, range rebuild, snapshot
backlog, counter reconciliation and drift of the stored daily table.

The jobs return the resulting table; ``plans.batch_jobs`` writes it back
partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import ingest, rollups
from clicktide.operators import recovery as ops
from clicktide.plans.common import Tables
from clicktide.plans.ingest import NEW_EVENTS
from clicktide.plans.rollups import OWNER_DAY_SQL

# The week merged and audited by the upsert and audit jobs, and the month rebuilt.
UPSERT_START, UPSERT_END = "2026-05-25", "2026-05-31"
REBUILD_START, REBUILD_END = "2026-05-01", "2026-05-31"
# Retention runs at this time and keeps 90 days.
RETENTION_AS_OF = "2026-06-06 12:00:00"
# Request ids that one ingestion batch spans.
BATCH_IDS = 1_000_000

UPSERT_DAILY_STATS_SQL = f"""WITH {OWNER_DAY_SQL},
fresh AS (SELECT * FROM owner_day WHERE date BETWEEN DATE '{UPSERT_START}' AND DATE '{UPSERT_END}')
SELECT s.user_id, s.date, s.total_clicks, s.unique_visitors, s.top_link_id, s.top_link_clicks, s.updated_at
FROM owner_daily_stats s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.user_id = s.user_id AND f.date = s.date)
UNION ALL
SELECT user_id, date, total_clicks, unique_visitors, top_link_id, top_link_clicks, now() FROM fresh"""

ROLLUP_RUN_AUDIT_SQL = f"""WITH {OWNER_DAY_SQL},
days AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '{UPSERT_START}', DATE '{UPSERT_END}', INTERVAL 1 DAY) t(d)),
flagged AS (
  SELECT o.date, EXISTS (SELECT 1 FROM owner_daily_stats s WHERE s.user_id = o.user_id AND s.date = o.date) AS stored
  FROM owner_day o WHERE o.date BETWEEN DATE '{UPSERT_START}' AND DATE '{UPSERT_END}')
SELECT 'daily_aggregator' AS worker_name, d.run_date, 'succeeded' AS status,
       count(f.date) FILTER (WHERE NOT f.stored) AS rows_inserted,
       count(f.date) FILTER (WHERE f.stored) AS rows_updated,
       count(f.date) AS rows_processed,
       now() AS started_at, now() AS finished_at, '' AS error
FROM days d LEFT JOIN flagged f ON f.date = d.run_date
GROUP BY d.run_date"""

RETENTION_SWEEP_SQL = """SELECT * FROM click_log WHERE event_time >= TIMESTAMPTZ '2026-03-08 12:00:00+00'"""

REBUILD_ROLLUPS_RANGE_SQL = f"""WITH {OWNER_DAY_SQL}
SELECT user_id, date, total_clicks, unique_visitors, top_link_id, top_link_clicks, updated_at
FROM owner_daily_stats WHERE NOT (date BETWEEN DATE '{REBUILD_START}' AND DATE '{REBUILD_END}')
UNION ALL
SELECT user_id, date, total_clicks, unique_visitors, top_link_id, top_link_clicks, now()
FROM owner_day WHERE date BETWEEN DATE '{REBUILD_START}' AND DATE '{REBUILD_END}'"""

SNAPSHOT_BACKLOG_SQL = """SELECT c.id, c.user_id, CAST(c.event_time AS DATE) AS snapshot_date, s.user_id IS NOT NULL AS has_snapshot
FROM click_log c LEFT JOIN day_snapshots s
  ON s.user_id = c.user_id AND s.snapshot_date = CAST(c.event_time AS DATE)
WHERE s.user_id IS NULL OR c.id > s.source_event_max_id"""

RECONCILE_LINK_COUNTERS_SQL = """WITH logged AS (SELECT link_id, count(*) AS n FROM click_log GROUP BY link_id)
SELECT coalesce(l.id, g.link_id) AS link_id, l.click_count, coalesce(g.n, 0) AS logged_clicks,
       l.click_count - coalesce(g.n, 0) AS drift
FROM link_catalog l FULL JOIN logged g ON g.link_id = l.id"""

LINK_LIFETIME_RECONCILE_SQL = f"""WITH {NEW_EVENTS},
added AS (
  SELECT link_id, (request_id - (SELECT min(request_id) FROM track_requests)) // {BATCH_IDS} + 1 AS batch, count(*) AS new_events
  FROM fresh GROUP BY ALL),
stored AS (
  SELECT l.id AS link_id, l.click_count, (SELECT count(*) FROM click_log c WHERE c.link_id = l.id) AS logged FROM link_catalog l),
steps AS (
  SELECT 0 AS batch, link_id, 0 AS new_events, 0 AS total FROM stored
  UNION ALL
  SELECT batch, link_id, new_events, sum(new_events) OVER (PARTITION BY link_id ORDER BY batch) FROM added)
SELECT p.batch, p.link_id, p.new_events, s.click_count + p.total AS counter, s.logged + p.total AS logged,
       s.click_count - s.logged AS drift
FROM steps p JOIN stored s ON s.link_id = p.link_id"""

DAILY_STATS_DRIFT_SQL = f"""WITH {OWNER_DAY_SQL}
SELECT coalesce(s.user_id, o.user_id) AS user_id, coalesce(s.date, o.date) AS date,
       CASE WHEN s.user_id IS NULL THEN 'missing_stored' WHEN o.user_id IS NULL THEN 'missing_fresh'
            ELSE 'different' END AS status,
       s.total_clicks AS stored_total_clicks, o.total_clicks AS fresh_total_clicks,
       s.top_link_id AS stored_top_link_id, o.top_link_id AS fresh_top_link_id
FROM owner_daily_stats s FULL JOIN owner_day o ON o.user_id = s.user_id AND o.date = s.date
WHERE s.user_id IS NULL OR o.user_id IS NULL
   OR s.total_clicks IS DISTINCT FROM o.total_clicks OR s.unique_visitors IS DISTINCT FROM o.unique_visitors
   OR s.top_link_id IS DISTINCT FROM o.top_link_id OR s.top_link_clicks IS DISTINCT FROM o.top_link_clicks"""


def fresh_daily(log: DataFrame, start: str, end: str) -> DataFrame:
    """Daily rollup of the log's events dated in [start, end]."""
    return rollups.daily_owner_rollup(ops.log_for_dates(log, start, end))


def upsert_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table after merging a fresh rollup of the last week of May."""
    t = Tables(spark, root)
    return ops.upsert(t.owner_daily_stats, fresh_daily(t.click_log, UPSERT_START, UPSERT_END), ops.DAILY_KEYS)


def rollup_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the daily runs of the last week of May against the stored table."""
    t = Tables(spark, root)
    fresh = fresh_daily(t.click_log, UPSERT_START, UPSERT_END)
    return ops.run_audit(t.owner_daily_stats, fresh, UPSERT_START, UPSERT_END)


def retention_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The click log without events older than 90 days before the retention time."""
    return ops.retained(Tables(spark, root).click_log, RETENTION_AS_OF)


def rebuild_rollups_range(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with May 2026 recomputed from the log and other dates untouched."""
    t = Tables(spark, root)
    fresh = fresh_daily(t.click_log, REBUILD_START, REBUILD_END)
    return ops.rebuild_range(t.owner_daily_stats, fresh, "date", REBUILD_START, REBUILD_END)


def snapshot_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Events that no daily snapshot covers yet."""
    t = Tables(spark, root)
    return ops.snapshot_backlog(t.click_log, t.day_snapshots)


def reconcile_link_counters(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime counters against logged clicks per link."""
    t = Tables(spark, root)
    return ops.reconcile_counters(t.link_catalog, t.click_log)


def link_lifetime_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Counter, logged clicks and their drift per link after each batch of requests, to find counters that drift."""
    t = Tables(spark, root)
    fresh = ingest.new_events(ingest.enriched_requests(t.track_requests, t.link_catalog), t.click_log)
    first_id = t.track_requests.select(F.min("request_id")).scalar()
    return ops.reconcile_batches(t.link_catalog, t.click_log, fresh, first_id, BATCH_IDS)


def daily_stats_drift(spark: SparkSession, root: str) -> DataFrame:
    """Owner-days where the stored daily table and a fresh rollup disagree."""
    t = Tables(spark, root)
    return ops.daily_drift(t.owner_daily_stats, rollups.daily_owner_rollup(t.click_log))
