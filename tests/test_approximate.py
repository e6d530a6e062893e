"""Approximate jobs stay inside their stated error bounds against exact answers."""

import math

import pytest

from clicktide.plans import analytics, metrics
from conftest import data_root


def _rank_ok(value, population, q):
    """value is a population member whose rank is within 1% (at least 1) of ceil(q * n)."""
    pop = sorted(population)
    n = len(pop)
    target = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(pop) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_daily_visitors(spark, table_set, request):
    con = request.getfixturevalue("duck_sf001" if table_set == "sf0.01" else "duck_odd")
    got = {(r.user_id, r.date.isoformat()): (r.total_clicks, r.approx_visitors)
           for r in analytics.approx_daily_visitors(spark, data_root(table_set)).collect()}
    exact = {
        (u, d.isoformat()): (n, v)
        for u, d, n, v in con.execute(
            "SELECT user_id, CAST(event_time AS DATE), count(*), count(DISTINCT ip_address) FROM click_log GROUP BY ALL"
        ).fetchall()
    }
    assert got.keys() == exact.keys()
    for k, (n, v) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - v) <= max(2, 0.05 * v), (k, got[k], v)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_hourly_click_quantiles(spark, table_set, request):
    con = request.getfixturevalue("duck_sf001" if table_set == "sf0.01" else "duck_odd")
    pops = {}
    for u, n in con.execute(
        "SELECT user_id, count(*) FROM click_log GROUP BY user_id, date_trunc('hour', event_time)"
    ).fetchall():
        pops.setdefault(u, []).append(n)
    rows = analytics.approx_hourly_click_quantiles(spark, data_root(table_set)).collect()
    assert {r.user_id for r in rows} == set(pops)
    for r in rows:
        assert r.hours == len(pops[r.user_id])
        assert _rank_ok(r.p50, pops[r.user_id], 0.5)
        assert _rank_ok(r.p95, pops[r.user_id], 0.95)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_request_latency_quantiles(spark, table_set, request):
    con = request.getfixturevalue("duck_sf001" if table_set == "sf0.01" else "duck_odd")
    pops = {}
    for name, v in con.execute("SELECT name, value FROM metric_samples WHERE kind = 'timing'").fetchall():
        pops.setdefault(name, []).append(v / 1e9)
    rows = metrics.approx_request_latency_quantiles(spark, data_root(table_set)).collect()
    assert {r.name for r in rows} == set(pops)
    for r in rows:
        assert r.samples == len(pops[r.name])
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(got, pops[r.name], q), (r.name, q, got)
