"""Click ingestion jobs: admit, enrich, deduplicate and count raw click requests.

Each job reads the tables under ``root`` and returns a DataFrame. The ``*_SQL``
constants restate the same results in DuckDB SQL over views named like the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.request_fields import (
    browser_name,
    client_ip,
    country_code,
    derived_key,
    device_type,
)
from clicktide.operators import ingest as ops
from clicktide.plans.common import Tables

# Text that is an optional sign and digits, as a regular expression (full match).
_INT_TEXT = "[+-]?[0-9]+"
# Leading/trailing white space, Unicode spaces included (RE2 classes).
_EDGE = r"^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$"

PARSED_REQUESTS = f"""
requests AS (SELECT DISTINCT * FROM track_requests),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(link_id_raw, ''), '{_INT_TEXT}')
                 THEN TRY_CAST(link_id_raw AS BIGINT) END AS link_id
  FROM requests)"""

ADMITTED_REQUESTS = PARSED_REQUESTS + """,
admitted AS (
  SELECT p.*, l.user_id FROM parsed p JOIN link_catalog l ON l.id = p.link_id AND l.public)"""


def _folded(col):
    return f"lower(replace(coalesce({col}, ''), 'İ', 'i'))"


CLIENT_IP = rf"""CASE WHEN coalesce(forwarded_for, '') <> ''
       THEN regexp_replace(split_part(forwarded_for, ',', 1), '{_EDGE}', '', 'g')
       ELSE regexp_replace(coalesce(remote_addr, ''), '^(?:\[([^\[\]]*)\]|([^:\[\]]*)):[^:\[\]]*$', '\1\2') END"""
COUNTRY = "CASE WHEN coalesce(country_header, '') <> '' THEN country_header ELSE 'US' END"
DEVICE = f"""CASE WHEN contains({_folded('user_agent')}, 'mobile') OR contains({_folded('user_agent')}, 'android')
            OR contains({_folded('user_agent')}, 'iphone') THEN 'mobile'
       WHEN contains({_folded('user_agent')}, 'tablet') OR contains({_folded('user_agent')}, 'ipad') THEN 'tablet'
       ELSE 'desktop' END"""
BROWSER = f"""CASE WHEN contains({_folded('user_agent')}, 'edg') THEN 'Edge'
       WHEN contains({_folded('user_agent')}, 'chrome') THEN 'Chrome'
       WHEN contains({_folded('user_agent')}, 'firefox') THEN 'Firefox'
       WHEN contains({_folded('user_agent')}, 'safari') THEN 'Safari'
       ELSE 'Other' END"""
DERIVED_KEY = """translate(rtrim(to_base64(unhex(sha256(
    CAST(link_id AS VARCHAR) || '|' || ip_address || '|' || user_agent || '|' || referrer || '|'
    || strftime(event_time, '%Y-%m-%dT%H:%M:00Z')))), '='), '+/', '-_')"""

ENRICHED_REQUESTS = ADMITTED_REQUESTS + f""",
enriched0 AS (
  SELECT request_id, user_id, link_id, coalesce(idempotency_header, '') AS header,
         coalesce(referrer, '') AS referrer, coalesce(user_agent, '') AS user_agent,
         {CLIENT_IP} AS ip_address,
         {COUNTRY} AS country_code,
         {DEVICE} AS device_type,
         {BROWSER} AS browser_name,
         request_time AS event_time
  FROM admitted),
enriched AS (
  SELECT request_id,
         CASE WHEN header <> '' THEN header ELSE {DERIVED_KEY} END AS idempotency_key,
         user_id, link_id, referrer, user_agent, ip_address, country_code, device_type,
         browser_name, event_time
  FROM enriched0)"""

NEW_EVENTS = ENRICHED_REQUESTS + """,
firsts AS (
  SELECT * FROM enriched
  QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY request_id) = 1),
fresh AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM click_log c WHERE c.idempotency_key = f.idempotency_key))"""

ADMIT_CLICK_REQUESTS_SQL = f"WITH {ADMITTED_REQUESTS} SELECT request_id, link_id, user_id FROM admitted"

RESOLVE_CLIENT_IPS_SQL = f"""WITH requests AS (SELECT DISTINCT * FROM track_requests)
SELECT request_id, {CLIENT_IP} AS client_ip FROM requests"""

FILL_COUNTRIES_SQL = f"""WITH requests AS (SELECT DISTINCT * FROM track_requests)
SELECT request_id, {COUNTRY} AS country_code FROM requests"""

CLASSIFY_DEVICES_SQL = f"""WITH requests AS (SELECT DISTINCT * FROM track_requests)
SELECT request_id, {DEVICE} AS device_type FROM requests"""

CLASSIFY_BROWSERS_SQL = f"""WITH requests AS (SELECT DISTINCT * FROM track_requests)
SELECT request_id, {BROWSER} AS browser_name FROM requests"""

FINGERPRINT_REQUESTS_SQL = f"""WITH {ENRICHED_REQUESTS}
SELECT request_id, {DERIVED_KEY} AS derived_key FROM enriched0"""

ENRICH_CLICK_REQUESTS_SQL = f"""WITH {ENRICHED_REQUESTS}
SELECT request_id, idempotency_key, user_id, link_id, referrer, user_agent, ip_address,
       country_code, device_type, browser_name, event_time
FROM enriched"""

DEDUPE_CLICK_REQUESTS_SQL = f"""WITH {ENRICHED_REQUESTS}
SELECT idempotency_key, request_id, user_id, link_id, ip_address, event_time, copies
FROM (SELECT *, count(*) OVER (PARTITION BY idempotency_key) AS copies FROM enriched)
QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY request_id) = 1"""

INGEST_CLICK_BATCH_SQL = f"""WITH {NEW_EVENTS}
SELECT request_id AS id, idempotency_key, user_id, link_id, referrer, user_agent, ip_address,
       country_code, device_type, browser_name, event_time, now() AS ingested_at
FROM fresh"""

INGEST_OUTCOME_COUNTS_SQL = f"""WITH {NEW_EVENTS}
SELECT date_trunc('hour', e.event_time) AS hour,
       count(f.request_id) AS ingested,
       count(*) - count(f.request_id) AS deduplicated
FROM enriched e LEFT JOIN fresh f ON f.request_id = e.request_id
GROUP BY 1"""

LINK_COUNTER_UPDATE_SQL = f"""WITH {NEW_EVENTS},
added AS (SELECT link_id, count(*) AS n FROM fresh GROUP BY link_id)
SELECT l.id, l.click_count + coalesce(a.n, 0) AS click_count, l.updated_at
FROM link_catalog l LEFT JOIN added a ON a.link_id = l.id"""

DUPLICATE_RATE_BY_LINK_SQL = f"""WITH {NEW_EVENTS}
SELECT e.link_id, count(*) AS admitted, count(*) - count(f.request_id) AS deduplicated,
       (count(*) - count(f.request_id)) / count(*) AS rate
FROM enriched e LEFT JOIN fresh f ON f.request_id = e.request_id
GROUP BY e.link_id"""

CLIENT_KEY_REUSE_SQL = f"""WITH {ADMITTED_REQUESTS}
SELECT idempotency_header AS idempotency_key, count(DISTINCT link_id) AS links,
       count(*) AS requests, min(request_id) AS first_request_id
FROM admitted WHERE coalesce(idempotency_header, '') <> ''
GROUP BY idempotency_header HAVING count(DISTINCT link_id) >= 2"""

REJECTED_REQUESTS_DAILY_SQL = f"""WITH {PARSED_REQUESTS},
reasons AS (
  SELECT p.request_id, CAST(p.request_time AS DATE) AS day,
         CASE WHEN p.link_id IS NULL THEN 'malformed'
              WHEN l.id IS NULL THEN 'unknown'
              WHEN NOT l.public THEN 'private' END AS reason
  FROM parsed p LEFT JOIN link_catalog l ON l.id = p.link_id)
SELECT day, reason, count(*) AS requests FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2"""

CONFORM_TRACK_REQUESTS_SQL = f"""WITH {PARSED_REQUESTS}
SELECT request_id,
       CASE WHEN link_id IS NULL THEN 'bad_link_id'
            WHEN length(coalesce(idempotency_header, '')) > 64 THEN 'key_too_long'
            WHEN length(coalesce(user_agent, '')) > 512 THEN 'user_agent_too_long'
            WHEN length(coalesce(referrer, '')) > 1024 THEN 'referrer_too_long'
            WHEN length(coalesce(country_header, '')) > 8 THEN 'country_too_long' END AS reject_reason
FROM parsed"""


def _violation(col, limit=None, empty=False):
    rule = f"CASE WHEN {col} IS NULL THEN 'null'"
    if limit:
        rule += f" WHEN length({col}) > {limit} THEN 'too_long'"
    if empty:
        rule += f" WHEN {col} = '' THEN 'empty'"
    return f"SELECT id, '{col}' AS column_name, {rule} END AS rule FROM click_log"


CONFORM_CLICK_LOG_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    [
        _violation("id"),
        _violation("idempotency_key", 64, True),
        _violation("user_id"),
        _violation("link_id"),
        _violation("referrer", 1024),
        _violation("user_agent", 512),
        _violation("ip_address", 64),
        _violation("country_code", 8),
        _violation("device_type", 32),
        _violation("browser_name", 32),
        _violation("event_time"),
        _violation("ingested_at"),
    ]
) + "\n) WHERE rule IS NOT NULL"


def _per_request(t: Tables, field) -> DataFrame:
    """One row per request id with one derived field. Repeated deliveries are identical
    rows, so the field is computed first and only (request_id, field) is shuffled."""
    return t.track_requests.select("request_id", field).distinct()


def admit_click_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests naming an existing public link, one row per request id, with the owner."""
    t = Tables(spark, root)
    admitted = ops.admit_requests(t.track_requests.select("request_id", "link_id_raw"), t.link_catalog)
    return admitted.select("request_id", "link_id", "user_id").distinct()


def resolve_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """Client IP of every request from the forwarded list or the remote address."""
    t = Tables(spark, root)
    return _per_request(t, client_ip("forwarded_for", "remote_addr").alias("client_ip"))


def fill_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country code of every request: the header, or US when it is empty."""
    t = Tables(spark, root)
    return _per_request(t, country_code("country_header").alias("country_code"))


def classify_devices(spark: SparkSession, root: str) -> DataFrame:
    """mobile / tablet / desktop of every request's user agent."""
    t = Tables(spark, root)
    return _per_request(t, device_type("user_agent").alias("device_type"))


def classify_browsers(spark: SparkSession, root: str) -> DataFrame:
    """Browser name of every request's user agent."""
    t = Tables(spark, root)
    return _per_request(t, browser_name("user_agent").alias("browser_name"))


def fingerprint_requests(spark: SparkSession, root: str) -> DataFrame:
    """The derived idempotency key of every admitted request, with or without a client key."""
    t = Tables(spark, root)
    admitted = ops.admit_requests(t.track_requests, t.link_catalog)
    ip = client_ip("forwarded_for", "remote_addr")
    return admitted.select(
        "request_id",
        derived_key("link_id", ip, "user_agent", "referrer", "request_time").alias("derived_key"),
    ).distinct()


def enrich_click_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored click fields of every admitted request."""
    t = Tables(spark, root)
    return ops.enriched_requests(t.track_requests, t.link_catalog).dropDuplicates(["request_id"])


def dedupe_click_requests(spark: SparkSession, root: str) -> DataFrame:
    """One event per idempotency key within the batch: the earliest request and its copies."""
    t = Tables(spark, root)
    firsts = ops.first_arrival_per_key(ops.enriched_requests(t.track_requests, t.link_catalog))
    return firsts.select("idempotency_key", "request_id", "user_id", "link_id", "ip_address", "event_time", "copies")


def ingest_click_batch(spark: SparkSession, root: str) -> DataFrame:
    """New click-log events of the request table: admitted, enriched, first per key and
    not already logged. ``plans.batch_jobs.ingest_requests`` appends them and advances counters."""
    t = Tables(spark, root)
    return ops.new_events(ops.enriched_requests(t.track_requests, t.link_catalog), t.click_log)


def ingest_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of request time: admitted requests that were ingested or deduplicated."""
    t = Tables(spark, root)
    return ops.ingest_outcome_counts(ops.enriched_requests(t.track_requests, t.link_catalog), t.click_log)


def link_counter_update(spark: SparkSession, root: str) -> DataFrame:
    """Every link's lifetime counter after the request table is ingested."""
    t = Tables(spark, root)
    enriched = ops.enriched_requests(t.track_requests, t.link_catalog)
    return ops.counters_after_batch(t.link_catalog, enriched, t.click_log).select("id", "click_count", "updated_at")


def duplicate_rate_by_link(spark: SparkSession, root: str) -> DataFrame:
    """Share of each link's admitted requests that were duplicates."""
    t = Tables(spark, root)
    return ops.link_duplicate_rates(ops.enriched_requests(t.track_requests, t.link_catalog), t.click_log)


def client_key_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Client keys used with two or more links."""
    t = Tables(spark, root)
    return ops.client_key_reuse(ops.admit_requests(t.track_requests, t.link_catalog))


def rejected_requests_daily(spark: SparkSession, root: str) -> DataFrame:
    """Turned-away requests per day and reason (malformed, unknown, private)."""
    t = Tables(spark, root)
    return ops.rejected_requests_daily(t.track_requests.select("request_id", "request_time", "link_id_raw"), t.link_catalog)


def conform_track_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the first limit it breaks, or NULL when it fits the log."""
    t = Tables(spark, root)
    # Repeated deliveries are equal in every column, so two columns are enough to tell them.
    return t.track_requests.select("request_id", ops.reject_reason()).distinct()


def conform_click_log(spark: SparkSession, root: str) -> DataFrame:
    """Stored log rows that break a NOT NULL, length or non-empty rule, one row per column."""
    return ops.log_violations(Tables(spark, root).click_log)
