"""Declared schemas of the stored tables and form inputs, and the stored log's limits."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols):
    return StructType([StructField(name, kind, True) for name, kind in cols])


L, S, T, D, I, B = LongType(), StringType(), TimestampType(), DateType(), IntegerType(), BooleanType()

ACCOUNTS = _schema(
    ("id", L), ("email", S), ("username", S), ("slug", S), ("first_name", S), ("last_name", S),
    ("bio", S), ("profile_color", S), ("created_at", T), ("updated_at", T),
)
LINK_CATALOG = _schema(
    ("id", L), ("user_id", L), ("title", S), ("url", S), ("position", I), ("public", B),
    ("icon_color", S), ("click_count", L), ("created_at", T), ("updated_at", T),
)
TRACK_REQUESTS = _schema(
    ("request_id", L), ("request_time", T), ("link_id_raw", S), ("idempotency_header", S),
    ("forwarded_for", S), ("remote_addr", S), ("user_agent", S), ("referrer", S), ("country_header", S),
)
CLICK_LOG = _schema(
    ("id", L), ("idempotency_key", S), ("user_id", L), ("link_id", L), ("referrer", S),
    ("user_agent", S), ("ip_address", S), ("country_code", S), ("device_type", S),
    ("browser_name", S), ("event_time", T), ("ingested_at", T),
)
LOGIN_SESSIONS = _schema(
    ("id", S), ("user_id", L), ("ip_address", S), ("user_agent", S), ("expires_at", T), ("created_at", T),
)
AUTH_REQUESTS = _schema(
    ("seq", L), ("at", T), ("kind", S), ("session_id", S), ("email", S), ("ip_address", S), ("user_agent", S),
)
ACCOUNT_FORMS = _schema(
    ("seq", L), ("at", T), ("kind", S), ("user_id", L), ("email", S), ("username", S),
    ("first_name", S), ("last_name", S), ("bio", S),
)
LINK_SUBMISSIONS = _schema(
    ("seq", L), ("id", L), ("at", T), ("user_id", L), ("title", S), ("url", S), ("public_raw", S),
)
HISTORY_CALLS = _schema(("seq", L), ("at", T), ("session_id", S), ("limit_raw", S), ("after_raw", S))
METRIC_SAMPLES = _schema(("seq", L), ("recorded_at", T), ("name", S), ("kind", S), ("value", L))
OWNER_DAILY_STATS = _schema(
    ("user_id", L), ("date", D), ("total_clicks", L), ("unique_visitors", L), ("top_link_id", L),
    ("top_link_clicks", L), ("updated_at", T),
)
DAY_SNAPSHOTS = _schema(
    ("user_id", L), ("snapshot_date", D), ("total_clicks", L), ("unique_visitors", L),
    ("top_link_id", L), ("source_event_max_id", L), ("created_at", T),
)
HOURLY_LINK_STATS = _schema(
    ("user_id", L), ("link_id", L), ("hour", T), ("click_count", L), ("unique_visitors", L), ("updated_at", T),
)
WORKER_RUNS = _schema(
    ("worker_name", S), ("run_date", D), ("status", S), ("rows_inserted", L), ("rows_updated", L),
    ("rows_processed", L), ("started_at", T), ("finished_at", T), ("error", S),
)

TABLES = {
    "accounts": ACCOUNTS,
    "link_catalog": LINK_CATALOG,
    "track_requests": TRACK_REQUESTS,
    "burst_requests": TRACK_REQUESTS,
    "click_log": CLICK_LOG,
    "login_sessions": LOGIN_SESSIONS,
    "auth_requests": AUTH_REQUESTS,
    "account_forms": ACCOUNT_FORMS,
    "link_submissions": LINK_SUBMISSIONS,
    "history_calls": HISTORY_CALLS,
    "metric_samples": METRIC_SAMPLES,
    "owner_daily_stats": OWNER_DAILY_STATS,
    "day_snapshots": DAY_SNAPSHOTS,
    "hourly_link_stats": HOURLY_LINK_STATS,
    "worker_runs": WORKER_RUNS,
}

# Character limits of the stored click log's text columns.
CLICK_LOG_LIMITS = {
    "idempotency_key": 64,
    "referrer": 1024,
    "user_agent": 512,
    "ip_address": 64,
    "country_code": 8,
    "device_type": 32,
    "browser_name": 32,
}
