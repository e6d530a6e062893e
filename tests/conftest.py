import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLE_NAMES = [
    "accounts", "link_catalog", "track_requests", "click_log", "login_sessions", "auth_requests",
    "account_forms", "link_submissions", "history_calls", "metric_samples", "owner_daily_stats",
    "day_snapshots", "burst_requests",
]


def data_root(name: str) -> str:
    return f"{DATA_DIR}/{name}"


@pytest.fixture(scope="session")
def spark():
    from clicktide.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="clicktide-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-test-ckpt-"))
    yield session
    session.stop()


def duck_for(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(data_root("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_root("odd"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clicktide-run-")
