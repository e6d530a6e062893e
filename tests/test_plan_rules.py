"""Plan rules every batch job keeps: no Python evaluation, no cross or nested-loop joins,
top-k lists limited before their shuffle, time windows filtered at the scan."""

import pytest

from clicktide.plans import accounts, analytics, ingest, metrics, recovery, reports, rollups
from clicktide.run import _jobs
from conftest import data_root

MODULES = (ingest, rollups, reports, accounts, recovery, metrics, analytics)
JOBS = [(m, name) for m in MODULES for name in _jobs(m)]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_or_cross_joins(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_root("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_top_k_lists_limit_before_shuffle(spark):
    for job in (reports.list_owner_links, reports.top_links_per_owner, reports.recent_daily_stats,
                reports.event_history_pages, analytics.referrer_hosts_top, metrics.metric_trailing_mean):
        df = job(spark, data_root("sf0.01"))
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString(), job.__name__


def test_window_filters_reach_the_scan(spark):
    plan = _plan(rollups.clicks_in_window(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
