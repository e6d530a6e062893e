"""Every job that has a SQL statement gives the same rows as DuckDB running it,
on the regular tables and on the copy with nulls, repeated rows and keys."""

import pytest

from clicktide.plans import accounts, analytics, ingest, metrics, recovery, refresh, reports, rollups, visitors
from conftest import data_root
from oracle import assert_same

# (module, job, columns left open: times of writing)
CASES = [
    (ingest, "admit_click_requests", ()),
    (ingest, "resolve_client_ips", ()),
    (ingest, "fill_countries", ()),
    (ingest, "classify_devices", ()),
    (ingest, "classify_browsers", ()),
    (ingest, "fingerprint_requests", ()),
    (ingest, "enrich_click_requests", ()),
    (ingest, "dedupe_click_requests", ()),
    (ingest, "ingest_click_batch", ("ingested_at",)),
    (ingest, "ingest_outcome_counts", ()),
    (ingest, "link_counter_update", ()),
    (ingest, "duplicate_rate_by_link", ()),
    (ingest, "client_key_reuse", ()),
    (ingest, "rejected_requests_daily", ()),
    (ingest, "conform_track_requests", ()),
    (ingest, "conform_click_log", ()),
    (rollups, "hourly_link_rollup", ("updated_at",)),
    (rollups, "daily_owner_rollup", ("updated_at",)),
    (rollups, "daily_snapshot_rollup", ("created_at",)),
    (rollups, "daily_top_link", ()),
    (rollups, "rollup_consistency_check", ()),
    (rollups, "clicks_in_window", ()),
]


def _sql(module, job):
    return getattr(module, job.upper() + "_SQL")


@pytest.mark.parametrize("module,job,drop", CASES, ids=[c[1] for c in CASES])
def test_regular_tables(spark, duck_sf001, module, job, drop):
    df = getattr(module, job)(spark, data_root("sf0.01"))
    assert_same(df, duck_sf001, _sql(module, job), drop)


@pytest.mark.parametrize("module,job,drop", CASES, ids=[c[1] for c in CASES])
def test_odd_tables(spark, duck_odd, module, job, drop):
    df = getattr(module, job)(spark, data_root("odd"))
    assert_same(df, duck_odd, _sql(module, job), drop)


REPORT_CASES = [
    (reports, "list_owner_links", ()),
    (reports, "top_links_per_owner", ()),
    (reports, "recent_daily_stats", ()),
    (reports, "event_history_pages", ()),
    (reports, "owner_totals", ()),
    (reports, "inactive_public_links", ()),
    (reports, "owner_dashboards", ()),
    (reports, "public_profiles", ()),
    (reports, "api_history_pages", ()),
]


@pytest.mark.parametrize("module,job,drop", REPORT_CASES, ids=[c[1] for c in REPORT_CASES])
def test_reports_regular(spark, duck_sf001, module, job, drop):
    df = getattr(module, job)(spark, data_root("sf0.01"))
    assert_same(df, duck_sf001, _sql(module, job), drop)


@pytest.mark.parametrize("module,job,drop", REPORT_CASES, ids=[c[1] for c in REPORT_CASES])
def test_reports_odd(spark, duck_odd, module, job, drop):
    df = getattr(module, job)(spark, data_root("odd"))
    assert_same(df, duck_odd, _sql(module, job), drop)


ACCOUNT_CASES = [
    (accounts, "register_accounts", ()),
    (accounts, "signup_rejections", ()),
    (accounts, "apply_profile_edits", ()),
    (accounts, "create_links", ()),
    (accounts, "normalize_link_urls", ()),
    (accounts, "match_logins_by_email", ()),
    (accounts, "open_login_sessions", ()),
    (accounts, "revoke_sessions", ()),
    (accounts, "resolve_sessions", ()),
    (accounts, "active_sessions_per_account", ()),
    (accounts, "email_case_collisions", ()),
    (accounts, "idle_accounts", ()),
    (accounts, "link_position_conflicts", ()),
    (accounts, "account_initials", ()),
    (accounts, "slugify_usernames", ()),
    (accounts, "routable_slugs", ()),
]


@pytest.mark.parametrize("module,job,drop", ACCOUNT_CASES, ids=[c[1] for c in ACCOUNT_CASES])
def test_accounts_regular(spark, duck_sf001, module, job, drop):
    df = getattr(module, job)(spark, data_root("sf0.01"))
    assert_same(df, duck_sf001, _sql(module, job), drop)


@pytest.mark.parametrize("module,job,drop", ACCOUNT_CASES, ids=[c[1] for c in ACCOUNT_CASES])
def test_accounts_odd(spark, duck_odd, module, job, drop):
    df = getattr(module, job)(spark, data_root("odd"))
    assert_same(df, duck_odd, _sql(module, job), drop)


MORE_CASES = [
    (metrics, "metric_counters", ()),
    (metrics, "metric_gauges", ()),
    (metrics, "metric_trailing_mean", ()),
    (metrics, "metrics_report", ()),
    (recovery, "upsert_daily_stats", ("updated_at",)),
    (recovery, "rollup_run_audit", ("started_at", "finished_at")),
    (recovery, "retention_sweep", ()),
    (recovery, "rebuild_rollups_range", ("updated_at",)),
    (recovery, "snapshot_backlog", ()),
    (recovery, "reconcile_link_counters", ()),
    (recovery, "link_lifetime_reconcile", ()),
    (recovery, "daily_stats_drift", ()),
    (refresh, "refresh_analytics", ("updated_at",)),
    (refresh, "hot_link_load", ()),
    (visitors, "visitor_visits", ()),
    (visitors, "trailing_visitors", ()),
    (visitors, "links_clicked_together", ()),
    (visitors, "export_click_history", ()),
    (analytics, "device_browser_daily", ()),
    (analytics, "country_daily", ()),
    (analytics, "referrer_hosts_top", ()),
    (analytics, "hour_of_day_profile", ()),
    (analytics, "returning_visitors", ()),
    (analytics, "late_ingest_daily", ()),
    (analytics, "hot_link_hours", ()),
    (analytics, "rolling_7day_clicks", ()),
    (analytics, "traffic_spike_flags", ()),
    (analytics, "week_over_week_owner", ()),
    (analytics, "approx_top_referrer_hosts", ()),
    (analytics, "new_vs_returning_daily", ()),
    (analytics, "link_first_click", ()),
    (accounts, "session_activity_daily", ()),
    (accounts, "signup_funnel_daily", ()),
]


@pytest.mark.parametrize("module,job,drop", MORE_CASES, ids=[c[1] for c in MORE_CASES])
def test_more_regular(spark, duck_sf001, module, job, drop):
    df = getattr(module, job)(spark, data_root("sf0.01"))
    assert_same(df, duck_sf001, _sql(module, job), drop)


@pytest.mark.parametrize("module,job,drop", MORE_CASES, ids=[c[1] for c in MORE_CASES])
def test_more_odd(spark, duck_odd, module, job, drop):
    df = getattr(module, job)(spark, data_root("odd"))
    assert_same(df, duck_odd, _sql(module, job), drop)
