"""Conformance of any stored table to its declared schema.

Values are cast to the declared types (``try_cast``: an unreadable value
becomes NULL instead of failing the job), text columns with a default get it
when absent, and each row gets ``reject_reason``: the first column that is
NULL where the table forbids it, or longer than its limit, as
``'<rule>:<column>'``; NULL when the row fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.schemas import TABLES

# Character limits of text columns in the stored tables.
LIMITS = {
    "accounts": {"email": 255, "username": 255, "slug": 255, "first_name": 255, "last_name": 255, "profile_color": 16},
    "login_sessions": {"id": 64, "ip_address": 64, "user_agent": 512},
    "link_catalog": {"title": 255, "icon_color": 16},
    "click_log": {
        "idempotency_key": 64, "referrer": 1024, "user_agent": 512, "ip_address": 64,
        "country_code": 8, "device_type": 32, "browser_name": 32,
    },
    "worker_runs": {"worker_name": 64, "status": 32, "error": 1024},
}

# Defaults of columns that may be left out when a row is written.
DEFAULTS = {
    "accounts": {"profile_color": "#3b82f6"},
    "login_sessions": {"ip_address": "", "user_agent": ""},
    "link_catalog": {"position": 0, "public": True, "icon_color": "#3b82f6", "click_count": 0},
    "click_log": {
        "referrer": "", "user_agent": "", "ip_address": "", "country_code": "", "device_type": "", "browser_name": "",
    },
    "owner_daily_stats": {"total_clicks": 0, "unique_visitors": 0, "top_link_clicks": 0},
    "day_snapshots": {"total_clicks": 0, "unique_visitors": 0, "source_event_max_id": 0},
    "hourly_link_stats": {"click_count": 0, "unique_visitors": 0},
    "worker_runs": {"rows_processed": 0, "error": ""},
}

# The only columns of the stored tables that may hold NULL.
NULLABLE = {"owner_daily_stats": {"top_link_id"}, "day_snapshots": {"top_link_id"}, "worker_runs": {"finished_at"}}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` cast to table ``name``'s schema, defaults filled, with ``reject_reason``."""
    schema = TABLES[name]
    limits, defaults, nullable = LIMITS.get(name, {}), DEFAULTS.get(name, {}), NULLABLE.get(name, set())
    cols = []
    for f in schema.fields:
        value = F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if f.name in defaults:
            value = F.coalesce(value, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(value.alias(f.name))
    typed = df.select(*cols)
    reason = F.lit(None).cast("string")
    for f in reversed(schema.fields):
        if f.name in limits:
            reason = F.when(F.length(f.name) > limits[f.name], F.lit(f"too_long:{f.name}")).otherwise(reason)
        if f.name not in nullable:
            reason = F.when(F.col(f.name).isNull(), F.lit(f"null:{f.name}")).otherwise(reason)
    return typed.withColumn("reject_reason", reason)
