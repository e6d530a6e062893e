"""Bot scoring flags scripted traffic and leaves ordinary visitors alone."""

import datetime as dt

from clicktide.operators.analytics import bot_traffic_scores
from clicktide.schemas import CLICK_LOG


AT = dt.datetime(2026, 5, 1, 13, 0, 0)


def _event(i, ip, agent, second):
    t = dt.datetime(2026, 5, 1, 12, 0, 0) + dt.timedelta(seconds=second)
    return (i, f"k{i}", 1, 10, "", agent, ip, "US", "desktop", "Other", t, t)


def test_scripted_visitor_is_flagged(spark):
    # Made-up visitors: one script firing 60 clicks in a minute, one person clicking twice.
    rows = [_event(i, "198.51.100.7", "python-requests/2.31", i) for i in range(60)]
    rows += [_event(100, "203.0.113.9", "Mozilla/5.0 (iPhone) Mobile Safari", 5),
             _event(101, "203.0.113.9", "Mozilla/5.0 (iPhone) Mobile Safari", 3600)]
    log = spark.createDataFrame(rows, CLICK_LOG)
    requests = spark.createDataFrame(
        [
            (1, "198.51.100.7", "a", "python-requests/2.31", AT), (2, "198.51.100.7", "a", "python-requests/2.31", AT),
            (3, "203.0.113.9", "b", "Mozilla/5.0 (iPhone) Mobile Safari", AT),
            *[(10 + i, "192.0.2.1", f"c{i % 2}", "curl/8.0", AT) for i in range(40)],
        ],
        "request_id long, ip_address string, idempotency_key string, user_agent string, event_time timestamp",
    )
    got = {r.ip_address: r for r in bot_traffic_scores(log, requests).collect()}
    assert got["198.51.100.7"].likely_bot
    assert got["198.51.100.7"].peak_clicks_per_minute == 60
    assert got["198.51.100.7"].retry_share == 0.5
    assert not got["203.0.113.9"].likely_bot
    assert got["203.0.113.9"].clicks == 2
    # A visitor that is only in the requests is scored as well.
    assert got["192.0.2.1"].likely_bot and got["192.0.2.1"].clicks == 0 and got["192.0.2.1"].peak_clicks_per_minute == 40


def test_features_match_brute_force(spark, duck_sf001):
    from clicktide.operators.analytics import BOT_AGENT_MARKERS
    from clicktide.plans import analytics
    from clicktide.plans.ingest import ENRICHED_REQUESTS
    from conftest import data_root

    botlike = " OR ".join(f"contains(lower(user_agent), '{m}')" for m in BOT_AGENT_MARKERS)
    sql = f"""WITH {ENRICHED_REQUESTS},
    sent AS (SELECT DISTINCT ip_address, user_agent, event_time, request_id, idempotency_key FROM enriched),
    seen AS (SELECT ip_address, user_agent, event_time, true AS logged FROM click_log
             UNION ALL SELECT ip_address, user_agent, event_time, false FROM sent),
    per_ip AS (SELECT ip_address, count(*) FILTER (WHERE logged) AS clicks, count(DISTINCT user_agent) AS agents,
                      count(*) FILTER (WHERE {botlike}) / count(*) AS bot_agent_share
               FROM seen GROUP BY ip_address),
    per_min AS (SELECT ip_address, max(n) AS peak FROM (
                  SELECT ip_address, logged, date_trunc('minute', event_time) AS m, count(*) AS n FROM seen GROUP BY ALL)
                GROUP BY ip_address),
    retries AS (SELECT ip_address, count(DISTINCT request_id) AS requests,
                       1 - count(DISTINCT idempotency_key) / count(DISTINCT request_id) AS retry_share
                FROM sent GROUP BY ip_address)
    SELECT p.ip_address, p.clicks, coalesce(r.requests, 0), p.agents, p.bot_agent_share, m.peak,
           coalesce(r.retry_share, 0.0)
    FROM per_ip p JOIN per_min m USING (ip_address) LEFT JOIN retries r USING (ip_address)"""
    want = {row[0]: tuple(round(float(x), 9) for x in row[1:]) for row in duck_sf001.execute(sql).fetchall()}
    got = {
        r.ip_address: tuple(round(float(x), 9) for x in (r.clicks, r.requests, r.agents, r.bot_agent_share,
                                                          r.peak_clicks_per_minute, r.retry_share))
        for r in analytics.bot_traffic_classifier(spark, data_root("sf0.01")).collect()
    }
    assert got == want
