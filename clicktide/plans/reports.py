"""Report jobs: link lists, top links, recent daily rows, totals, dashboards,
public profiles and the click-history API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import reports as ops
from clicktide.plans.common import Tables

_LINK_STRUCT = (
    "struct_pack(id := id, title := title, url := url, position := position, public := public, "
    "click_count := click_count)"
)

LIST_OWNER_LINKS_SQL = """SELECT user_id, id, position, rank FROM (
  SELECT user_id, id, position, row_number() OVER (PARTITION BY user_id ORDER BY position, id) AS rank
  FROM link_catalog WHERE id > 0)
WHERE rank <= 100"""

TOP_LINKS_PER_OWNER_SQL = """SELECT user_id, id, click_count, rank FROM (
  SELECT user_id, id, click_count,
         row_number() OVER (PARTITION BY user_id ORDER BY click_count DESC, id) AS rank
  FROM link_catalog)
WHERE rank <= 5"""

RECENT_DAILY_STATS_SQL = """SELECT user_id, date, total_clicks, unique_visitors,
       coalesce(top_link_id, 0) AS top_link_id, top_link_clicks, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rank FROM owner_daily_stats)
WHERE rank <= 14"""

EVENT_HISTORY_PAGES_SQL = """SELECT id, idempotency_key, user_id, link_id, referrer, user_agent, ip_address,
       country_code, device_type, browser_name, event_time, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rank FROM click_log WHERE id > 0)
WHERE rank <= 50"""

OWNER_TOTALS_SQL = """SELECT a.id AS user_id, coalesce(t.n, 0) AS total_clicks, coalesce(t.v, 0) AS unique_visitors
FROM accounts a LEFT JOIN (
  SELECT user_id, count(*) AS n, count(DISTINCT ip_address) AS v FROM click_log GROUP BY user_id) t
ON t.user_id = a.id"""

INACTIVE_PUBLIC_LINKS_SQL = """SELECT id, user_id, click_count, created_at FROM link_catalog l
WHERE public AND NOT EXISTS (SELECT 1 FROM click_log c WHERE c.link_id = l.id)"""

OWNER_DASHBOARDS_SQL = f"""WITH
first_links AS (
  SELECT user_id, list({_LINK_STRUCT} ORDER BY position, id) AS links FROM (
    SELECT * FROM link_catalog
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY position, id) <= 100)
  GROUP BY user_id),
best AS (
  SELECT user_id, list({_LINK_STRUCT} ORDER BY click_count DESC, id) AS top_links FROM (
    SELECT * FROM link_catalog
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY click_count DESC, id) <= 5)
  GROUP BY user_id),
recent AS (
  SELECT user_id, list(struct_pack(date := date, total_clicks := total_clicks,
         unique_visitors := unique_visitors, top_link_id := coalesce(top_link_id, 0),
         top_link_clicks := top_link_clicks) ORDER BY date DESC) AS daily FROM (
    SELECT * FROM owner_daily_stats
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC) <= 14)
  GROUP BY user_id),
totals AS (
  SELECT user_id, count(*) AS n, count(DISTINCT ip_address) AS v FROM click_log GROUP BY user_id)
SELECT a.id AS user_id, a.slug, a.first_name, a.last_name,
       coalesce(t.n, 0) AS total_clicks, coalesce(t.v, 0) AS unique_visitors,
       coalesce(f.links, []) AS links, coalesce(b.top_links, []) AS top_links,
       coalesce(r.daily, []) AS daily
FROM accounts a
LEFT JOIN totals t ON t.user_id = a.id
LEFT JOIN first_links f ON f.user_id = a.id
LEFT JOIN best b ON b.user_id = a.id
LEFT JOIN recent r ON r.user_id = a.id"""


def _initial_sql(col):
    first = f"substring(coalesce({col}, ''), 1, 1)"
    return f"CASE WHEN length(upper({first})) = length({first}) THEN upper({first}) ELSE {first} END"


INITIALS_SQL = f"({_initial_sql('first_name')} || {_initial_sql('last_name')})"
ROUTABLE_SQL = (
    "(NOT contains(slug, '.') AND slug NOT IN "
    "('login', 'logout', 'register', 'dashboard', 'links', 'api', 'metrics', 'static', 'up'))"
)

PUBLIC_PROFILES_SQL = f"""WITH shown AS (
  SELECT user_id, list({_LINK_STRUCT} ORDER BY position, id) AS links FROM (
    SELECT * FROM link_catalog WHERE public
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY position, id) <= 100)
  GROUP BY user_id)
SELECT a.id AS user_id, a.slug, a.first_name, a.last_name, a.bio, {INITIALS_SQL} AS initials,
       coalesce(s.links, []) AS links
FROM accounts a LEFT JOIN shown s ON s.user_id = a.id
WHERE {ROUTABLE_SQL}"""


def _query_int_sql(col):
    return f"""CASE WHEN regexp_full_match(coalesce({col}, ''), '[+-]?[0-9]+')
     THEN coalesce(TRY_CAST({col} AS BIGINT),
                   CASE WHEN {col} LIKE '-%' THEN CAST('-9223372036854775808' AS BIGINT)
                        ELSE CAST('9223372036854775807' AS BIGINT) END)
     ELSE 0 END"""


HISTORY_CALLS_SQL = f"""
calls AS (
  SELECT h.seq, s.user_id AS caller,
         CASE WHEN {_query_int_sql('h.limit_raw')} <= 0 OR {_query_int_sql('h.limit_raw')} > 100 THEN 50
              ELSE {_query_int_sql('h.limit_raw')} END AS page_size,
         {_query_int_sql('h.after_raw')} AS after
  FROM history_calls h
  LEFT JOIN (SELECT * FROM login_sessions WHERE user_id IN (SELECT id FROM accounts)) s
    ON s.id = h.session_id AND s.expires_at > h.at),
ranked AS (
  SELECT c.seq, e.*, row_number() OVER (PARTITION BY c.seq ORDER BY e.id) AS r, c.page_size
  FROM calls c JOIN click_log e ON e.user_id = c.caller AND e.id > c.after),
pages AS (SELECT * FROM ranked WHERE r <= page_size)"""

API_HISTORY_PAGES_SQL = f"""WITH {HISTORY_CALLS_SQL},
ids AS (SELECT seq, list(id ORDER BY id) AS event_ids FROM pages GROUP BY seq)
SELECT c.seq, CASE WHEN c.caller IS NULL THEN 'unauthorized' ELSE 'ok' END AS status,
       c.caller AS user_id,
       CASE WHEN c.caller IS NOT NULL THEN coalesce(i.event_ids, []) END AS event_ids,
       CASE WHEN c.caller IS NOT NULL THEN coalesce(i.event_ids[-1], 0) END AS next_after
FROM calls c LEFT JOIN ids i ON i.seq = c.seq"""

_EVENT_TIME_SQL = (
    r"regexp_replace(regexp_replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '0+$', ''), '\.$', '') || 'Z'"
)

EXPORT_HISTORY_JSON_SQL = f"""WITH {HISTORY_CALLS_SQL},
docs AS (
  SELECT seq, list(struct_pack("ID" := id, "IdempotencyKey" := idempotency_key, "UserID" := user_id,
         "LinkID" := link_id, "Referrer" := referrer, "UserAgent" := user_agent,
         "IPAddress" := ip_address, "CountryCode" := country_code, "DeviceType" := device_type,
         "BrowserName" := browser_name, "EventTime" := {_EVENT_TIME_SQL}) ORDER BY id) AS events,
         max(id) AS last_id
  FROM pages GROUP BY seq)
SELECT c.seq, CAST(to_json(struct_pack(events := d.events, next_after := coalesce(d.last_id, 0))) AS VARCHAR) AS body
FROM calls c LEFT JOIN docs d ON d.seq = c.seq
WHERE c.caller IS NOT NULL"""


def list_owner_links(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's first 100 links in display order, private included."""
    ranked = ops.list_links(Tables(spark, root).link_catalog, only_public=False, limit=100, after_id=0)
    return ranked.select("user_id", "id", "position", "rank")


def top_links_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """Five links per owner with the highest lifetime counters."""
    return ops.top_links(Tables(spark, root).link_catalog, 5).select("user_id", "id", "click_count", "rank")


def recent_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest fourteen stored daily rows per owner."""
    rows = ops.recent_daily(Tables(spark, root).owner_daily_stats, 14)
    return rows.select("user_id", "date", "total_clicks", "unique_visitors", "top_link_id", "top_link_clicks", "rank")


def event_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """First page (50 events after id 0) of every owner's click history."""
    return ops.history_page(Tables(spark, root).click_log, after_id=0, limit=50)


def owner_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and exact distinct visitor IPs per account over the retained log."""
    t = Tables(spark, root)
    return ops.owner_totals(t.accounts, t.click_log)


def inactive_public_links(spark: SparkSession, root: str) -> DataFrame:
    """Public links without a click in the retained log."""
    t = Tables(spark, root)
    clicked = t.click_log.select(F.col("link_id").alias("id")).distinct()
    public = t.link_catalog.filter(F.col("public")).select("id", "user_id", "click_count", "created_at")
    return public.join(clicked, "id", "left_anti")


def owner_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Every account's dashboard in one pass."""
    t = Tables(spark, root)
    return ops.owner_dashboards(t.accounts, t.link_catalog, t.click_log, t.owner_daily_stats)


def public_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Public profile of every routable account."""
    t = Tables(spark, root)
    return ops.public_profiles(t.accounts, t.link_catalog)


def _calls(t: Tables) -> DataFrame:
    return ops.authorize_calls(t.history_calls, t.login_sessions, t.accounts)


def api_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """Answer of every history API call: status, caller, page event ids and next cursor."""
    t = Tables(spark, root)
    return ops.api_history_pages(_calls(t), t.click_log)


def export_history_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON document of every authorized history call."""
    t = Tables(spark, root)
    return ops.history_json(_calls(t), t.click_log)
