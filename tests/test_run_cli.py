"""The command-line runner finds jobs by name and writes their results."""

from clicktide import run
from clicktide.plans import rollups
from conftest import data_root


def test_list_and_run(spark, scratch, capsys):
    run.main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "daily_owner_rollup" in listed and "stream_ingest_clicks" in listed
    run.main(["daily_owner_rollup", data_root("sf0.01"), f"{scratch}/daily"])
    written = spark.read.parquet(f"{scratch}/daily")
    assert written.count() == rollups.daily_owner_rollup(spark, data_root("sf0.01")).count()


def test_explain_prints_plan(spark, capsys):
    run.main(["hourly_link_rollup", data_root("sf0.01"), "--explain"])
    out = capsys.readouterr().out
    assert "HashAggregate" in out and "Scan parquet" in out
