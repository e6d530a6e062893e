"""Edge cases of the per-row rules and the small-table semantics."""

import datetime as dt

from pyspark.sql import functions as F

from clicktide.functions import (
    browser_name,
    client_ip,
    derived_key,
    device_type,
    initials,
    is_routable_slug,
    normalize_url,
    parse_int64,
    parse_query_int,
    slugify,
)
from clicktide.functions.params import page_limit, page_limit_value
from clicktide.operators import accounts, links, metrics, reports, rollups
from clicktide.schemas import ACCOUNT_FORMS, ACCOUNTS, CLICK_LOG, LINK_CATALOG, LINK_SUBMISSIONS, METRIC_SAMPLES


def _map(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.out for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_slugs(spark):
    got = _map(spark, ["Justin K", "  Data Engineer ", "Go/Postgres", "!!!", "José Ñ", "İx", None, "A--b__C"], slugify)
    assert got == ["justin-k", "data-engineer", "go-postgres", "", "jos", "ix", "", "a-b-c"]


def test_devices_and_browsers(spark):
    agents = [
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X)",
        "Mozilla/5.0 (iPad; CPU OS 17_0 like Mac OS X)",
        "Mozilla/5.0 (Macintosh; Intel Mac OS X)",
        "iPad Mobile",
        "Android Tablet",
        "",
        None,
    ]
    assert _map(spark, agents, device_type) == ["mobile", "tablet", "desktop", "mobile", "mobile", "desktop", "desktop"]
    edge = "Mozilla/5.0 AppleWebKit Chrome/120 Safari/537.36 Edg/120"
    assert _map(spark, [edge, "CHROME", "firefox", "Safari", "curl"], browser_name) == ["Edge", "Chrome", "Firefox", "Safari", "Other"]


def test_urls(spark):
    values = ["example.com", "https://example.com", "mailto:a@example.com", "/resume.pdf", "", "HTTP://X",
              "//host", "ftp://x", " \t tel:123\n", None]
    assert _map(spark, values, normalize_url) == [
        "https://example.com", "https://example.com", "mailto:a@example.com", "/resume.pdf", "https://",
        "HTTP://X", "//host", "https://ftp://x", "tel:123", "https://",
    ]


def test_reserved_slugs(spark):
    assert _map(spark, ["api", "justin", "API", "a.b", "up"], is_routable_slug) == [False, True, True, False, False]


def test_initials(spark):
    df = spark.createDataFrame(
        [("justin", "kim"), ("", "kim"), ("", ""), ("ßa", "émile"), (" x", "y"), ("😀", "z")], "a string, b string"
    )
    got = [r.i for r in df.select(initials("a", "b").alias("i")).collect()]
    assert got == ["JK", "K", "", "ßÉ", " Y", "😀Z"]


def test_link_id_parsing(spark):
    got = _map(spark, [" 12", "+12", "1.5", "9" * 20, "abc", "", None, "0", "-3", "12\n"], parse_int64)
    assert got == [None, 12, None, None, None, None, None, 0, -3, None]


def test_query_ints_and_limits(spark):
    got = _map(spark, ["", "5", "-5", "abc", "9" * 25, "-" + "9" * 25, None], parse_query_int)
    assert got == [0, 5, -5, 0, 2**63 - 1, -(2**63), 0]
    limits = _map(spark, ["0", "1", "100", "101", "-4"], lambda c: page_limit(parse_query_int(c)))
    assert limits == [50, 1, 100, 50, 50]
    assert [page_limit_value(n) for n in (0, 1, 100, 101)] == [50, 1, 100, 50]


def test_client_ips(spark):
    # Made-up proxy lists and remote addresses.
    df = spark.createDataFrame(
        [("", "[::1]:80"), ("", "::1"), (", 1.2.3.4", "9.9.9.9:1"), (" 10.0.0.5 , 172.16.0.1", "x:1"),
         (None, "1.2.3.4:5678"), ("", ""), (" 5.6.7.8 ", "")],
        "ff string, ra string",
    )
    got = [r.ip for r in df.select(client_ip("ff", "ra").alias("ip")).collect()]
    assert got == ["::1", "::1", "", "10.0.0.5", "1.2.3.4", "", "5.6.7.8"]


def test_key_minute_bucket(spark):
    times = ["2026-07-20 12:30:12", "2026-07-20 12:30:32", "2026-07-20 12:31:22"]
    df = spark.createDataFrame([(10, "127.0.0.1", "ua", "ref", t) for t in times], "l long, ip string, ua string, r string, t string")
    keys = [r.k for r in df.select(derived_key("l", "ip", "ua", "r", F.to_timestamp("t")).alias("k")).collect()]
    assert keys[0] == keys[1] == "0hH_3wbTnrL1h7UXjlIA6fZMIap-bNr4F34FZhqlND4"
    assert keys[2] == "sS-eGv128kuNu1GSsk_vahk10hul-Q0o0sGXxWX7nkw"


def _log(spark, rows):
    return spark.createDataFrame(
        [(i, f"k{i}", u, link, "", "ua", ip, "US", "desktop", "Other", t, t) for i, u, link, ip, t in rows], CLICK_LOG
    )


def test_daily_top_link_tie_and_visitors(spark):
    t = dt.datetime(2026, 5, 1, 10, 0)
    log = _log(spark, [(1, 9, 20, "1.1.1.1", t), (2, 9, 10, "1.1.1.1", t + dt.timedelta(hours=2))])
    row = rollups.daily_owner_rollup(log).first()
    assert (row.total_clicks, row.unique_visitors, row.top_link_id, row.top_link_clicks) == (2, 1, 10, 1)


def test_window_bounds(spark):
    start, end = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 8)
    log = _log(spark, [(1, 1, 1, "a", start), (2, 1, 1, "a", end), (3, 1, 1, "a", end - dt.timedelta(microseconds=1))])
    got = sorted(r.id for r in rollups.clicks_in_window(log, "2026-05-01 00:00:00+00:00", "2026-05-08 00:00:00+00:00").collect())
    assert got == [1, 3]


def test_signup_chain(spark):
    # Made-up sign-up forms: (email, username) pairs chained by shared keys.
    at = dt.datetime(2026, 6, 1)
    forms = spark.createDataFrame(
        [(1, at, "signup", 101, "a@x", "x", "A", "B", None), (2, at, "signup", 102, "A@X", "y", "C", "D", None),
         (3, at, "signup", 103, "b@x", "y", "E", "F", None), (4, at, "signup", 104, "c@x", "!!!", "G", "H", None)],
        ACCOUNT_FORMS,
    )
    existing = spark.createDataFrame([], ACCOUNTS)
    accepted = accounts.accept_signups(forms, existing)
    assert sorted(r.seq for r in accepted.collect()) == [1, 3]
    reasons = {r.seq: r.reason for r in accounts.signup_rejections(forms, existing, accepted).collect()}
    assert reasons == {2: "email_taken", 4: "empty_slug"}


def test_new_link_positions(spark):
    at = dt.datetime(2026, 6, 1)
    stored = spark.createDataFrame(
        [(1, 7, "t", "u", 0, True, "#fff", 0, at, at), (2, 7, "t", "u", 7, True, "#fff", 0, at, at)], LINK_CATALOG
    )
    subs = spark.createDataFrame(
        [(1, 50, at, 7, "a", "x.com", "on"), (2, 51, at, 8, "b", "/p", "ON"), (3, 52, at, 7, None, None, None)],
        LINK_SUBMISSIONS,
    )
    got = {r.id: (r.position, r.public, r.url, r.title) for r in links.create_links(subs, stored).collect()}
    assert got == {50: (8, True, "https://x.com", "a"), 51: (0, False, "/p", "b"), 52: (9, False, "https://", "")}


def test_trailing_timings_drop_oldest(spark):
    rows = [(i, dt.datetime(2026, 6, 1), "lat", "timing", 1_000_000_000 if i == 0 else 0) for i in range(1025)]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    row = metrics.metric_trailing_mean(df).first()
    assert row.samples == 1024 and row.mean_seconds == 0.0
    report = {r.name: r.line for r in metrics.metrics_report(
        spark.createDataFrame([(1, dt.datetime(2026, 6, 1), "c", "counter", 2), (2, dt.datetime(2026, 6, 1), "g", "gauge", 5),
                               (3, dt.datetime(2026, 6, 1), "t", "timing", 10_000_000)], METRIC_SAMPLES)).collect()}
    assert report == {"c": "c 2", "g": "g 5", "t_seconds": "t_seconds 0.010000"}


def test_idle_account_dashboard(spark):
    # A made-up account with no links, clicks or daily rows.
    at = dt.datetime(2026, 6, 1)
    people = spark.createDataFrame([(1, "a@x", "a", "a", "A", "B", "", "#fff", at, at)], ACCOUNTS)
    empty_links = spark.createDataFrame([], LINK_CATALOG)
    empty_log = spark.createDataFrame([], CLICK_LOG)
    daily = spark.createDataFrame([], "user_id long, date date, total_clicks long, unique_visitors long, "
                                      "top_link_id long, top_link_clicks long, updated_at timestamp")
    row = reports.owner_dashboards(people, empty_links, empty_log, daily).first()
    assert (row.total_clicks, row.unique_visitors, row.links, row.top_links, row.daily) == (0, 0, [], [], [])


def test_event_history_for_cursors(spark):
    t = dt.datetime(2026, 5, 1)
    log = _log(spark, [(i, 1 if i % 3 else 2, 5, "a", t) for i in range(1, 40)])
    cursors = spark.createDataFrame([(1, 10), (2, 0), (3, 0)], "user_id long, after_id long")
    rows = reports.event_history(log, cursors, limit=5).collect()
    by_owner = {}
    for r in sorted(rows, key=lambda r: r.rank):
        by_owner.setdefault(r.user_id, []).append(r.id)
    assert by_owner == {1: [11, 13, 14, 16, 17], 2: [3, 6, 9, 12, 15]}
    assert "ingested_at" not in reports.event_history(log, cursors).columns


def test_session_expiry_is_strict(spark):
    # Made-up sessions and accounts.
    at = dt.datetime(2026, 6, 1)
    as_of = dt.datetime(2026, 6, 6)
    people = spark.createDataFrame([(1, "a@x", "a", "a", "A", "B", "", "#fff", at, at)], ACCOUNTS)
    sessions = spark.createDataFrame(
        [("s-exact", 1, "", "", as_of, at), ("s-later", 1, "", "", as_of + dt.timedelta(seconds=1), at),
         ("s-ghost", 9, "", "", as_of + dt.timedelta(days=1), at)],
        "id string, user_id long, ip_address string, user_agent string, expires_at timestamp, created_at timestamp",
    )
    got = [r.session_id for r in accounts.resolve_sessions(sessions, people, "2026-06-06 00:00:00").collect()]
    assert got == ["s-later"]
    calls = spark.createDataFrame(
        [(1, as_of, "s-exact", "10", ""), (2, as_of - dt.timedelta(seconds=1), "s-exact", "10", ""), (3, as_of, None, "", "")],
        "seq long, at timestamp, session_id string, limit_raw string, after_raw string",
    )
    callers = {r.seq: r.user_id for r in reports.authorize_calls(calls, sessions, people).collect()}
    assert callers == {1: None, 2: 1, 3: None}


def test_login_emails_are_not_trimmed(spark):
    # Made-up login posts against one account.
    at = dt.datetime(2026, 6, 1)
    people = spark.createDataFrame([(1, "Ann@X.test", "ann", "ann", "A", "B", "", "#fff", at, at)], ACCOUNTS)
    auth = spark.createDataFrame(
        [(1, at, "login", "t1", "ann@x.test", "", ""), (2, at, "login", "t2", " ann@x.test ", "", ""),
         (3, at, "login", "t3", "", "", ""), (4, at, "logout", "t1", None, "", "")],
        "seq long, at timestamp, kind string, session_id string, email string, ip_address string, user_agent string",
    )
    assert [(r.seq, r.user_id) for r in accounts.match_logins(auth, people).collect()] == [(1, 1)]
    opened = accounts.open_sessions(auth, people).first()
    assert opened.id == "t1" and opened.expires_at == at + dt.timedelta(days=30)


def test_history_pages_do_not_depend_on_the_join_strategy(spark):
    from clicktide.plans import reports as report_plans
    from conftest import data_root

    def run():
        pages = sorted(map(tuple, report_plans.api_history_pages(spark, data_root("odd")).collect()), key=repr)
        docs = sorted(map(tuple, report_plans.export_history_json(spark, data_root("odd")).collect()), key=repr)
        return pages, docs

    with_broadcast = run()
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        assert run() == with_broadcast
    finally:
        spark.conf.set(key, before)


def test_batch_reconciliation_keeps_a_known_drift(spark):
    from clicktide.operators.recovery import reconcile_batches

    # Made up: link 1 counted 5 clicks but only 3 are logged; link 2 agrees and gets nothing new.
    links = spark.createDataFrame([(1, 5), (2, 1)], "id long, click_count long")
    log = spark.createDataFrame([(1,), (1,), (1,), (2,)], "link_id long")
    fresh = spark.createDataFrame([(10, 1), (19, 1), (20, 1), (45, 1)], "id long, link_id long")
    rows = reconcile_batches(links, log, fresh, F.lit(10), 10).orderBy("link_id", "batch").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 0, 5, 3, 2), (1, 1, 2, 7, 5, 2), (2, 1, 1, 8, 6, 2), (4, 1, 1, 9, 7, 2), (0, 2, 0, 1, 1, 0)]


def test_large_counters_are_printed_exactly(spark):
    from clicktide.operators.metrics import metrics_report

    samples = spark.createDataFrame([(1, "clicks", "counter", 2**53), (2, "clicks", "counter", 1)], "seq long, name string, kind string, value long")
    assert metrics_report(samples).first()["line"] == "clicks 9007199254740993"
