"""History API documents compare as parsed JSON with the SQL statement's documents."""

import json

import pytest

from clicktide.plans import reports
from conftest import data_root


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_export_history_json(spark, table_set, request):
    con = request.getfixturevalue("duck_sf001" if table_set == "sf0.01" else "duck_odd")
    got = {r["seq"]: json.loads(r["body"]) for r in reports.export_history_json(spark, data_root(table_set)).collect()}
    want = {seq: json.loads(body) for seq, body in con.execute(reports.EXPORT_HISTORY_JSON_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert got == want
    empty = [b for b in got.values() if b["events"] is None]
    assert all(b["next_after"] == 0 for b in empty)
    assert any(b["events"] for b in got.values())


def test_event_time_format(spark):
    from pyspark.sql import functions as F

    from clicktide.operators.reports import rfc3339_utc

    df = spark.createDataFrame(
        [("2026-05-01 10:00:00",), ("2026-05-01 10:00:00.5",), ("2026-05-01 10:00:00.123456",)], "t string"
    ).select(rfc3339_utc(F.col("t").cast("timestamp")).alias("s"))
    assert sorted(r.s for r in df.collect()) == [
        "2026-05-01T10:00:00.123456Z",
        "2026-05-01T10:00:00.5Z",
        "2026-05-01T10:00:00Z",
    ]
