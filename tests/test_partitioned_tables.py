"""Jobs over a table folder whose click log is partitioned by date (and batch) give
the same answers, and time windows prune date folders."""

import shutil

from pyspark.sql import functions as F

from clicktide.plans import reports, rollups
from clicktide.plans.common import Tables
from conftest import TABLE_NAMES, data_root
from oracle import spark_rows


def _rows(df):
    return sorted(spark_rows(df, ("updated_at", "created_at"))[1], key=repr)


def test_partitioned_log(spark, scratch):
    src = data_root("sf0.01")
    dst = f"{scratch}/tables"
    log = Tables(spark, src).click_log.withColumn("event_date", F.to_date("event_time")).withColumn(
        "batch_id", (F.col("id") % 3).cast("long")
    )
    log.write.partitionBy("event_date", "batch_id").parquet(f"{dst}/click_log.parquet")
    for name in TABLE_NAMES:
        if name != "click_log":
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    assert "batch_id" not in Tables(spark, dst).click_log.columns
    assert _rows(rollups.daily_owner_rollup(spark, dst)) == _rows(rollups.daily_owner_rollup(spark, src))
    assert _rows(reports.owner_dashboards(spark, dst)) == _rows(reports.owner_dashboards(spark, src))
    window = rollups.clicks_in_window(spark, dst)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert _rows(window.drop("event_date")) == _rows(rollups.clicks_in_window(spark, src))
