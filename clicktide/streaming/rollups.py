"""Stored rollup tables kept current while click-log batches arrive.

A micro-batch only tells which UTC days it touches. Those days are computed
again from all of their events in the log, never by adding partial results, and
replace the same days of the stored hourly, daily and snapshot tables. So a
click counts with its visitor however late it arrives, rows missing from a
touched day are repaired, and a replayed batch writes the same tables again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clicktide.operators import recovery, rollups
from clicktide.schemas import CLICK_LOG, DAY_SNAPSHOTS, HOURLY_LINK_STATS, OWNER_DAILY_STATS
from clicktide.sources import sinks

HOURLY_STORED = StructType([*HOURLY_LINK_STATS.fields, StructField("hour_date", DateType())])


def on_days(log: DataFrame, days: list[dt.date]) -> DataFrame:
    """Events of the given UTC days; a log partitioned by ``event_date`` is pruned to them."""
    day = F.col("event_date") if "event_date" in log.columns else F.to_date("event_time")
    return recovery.log_for_dates(log, min(days).isoformat(), max(days).isoformat()).filter(day.isin(days))


class RollupStream:
    """Keep the hourly, daily and snapshot tables current over a click-log stream."""

    def __init__(
        self, spark: SparkSession, log: DataFrame | Callable[[], DataFrame], out_dir: str, hourly: bool = True,
        daily: bool = True, retained_from: Callable[[], dt.date] | None = None,
    ):
        """``log`` may be a function that reads the log: it is called for every batch, so
        that events appended meanwhile are seen. ``hourly`` keeps the hourly table;
        ``daily`` keeps the daily and snapshot tables. ``retained_from`` gives the first
        day of which the log still holds all events; earlier days stay as stored."""
        self.spark = spark
        self.read_log = log if callable(log) else lambda: log
        self.out_dir = out_dir.rstrip("/")
        self.keep_hourly, self.keep_daily = hourly, daily
        self.retained_from = retained_from

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # At most one row per calendar day reaches the driver.
        days = [r["day"] for r in batch.select(F.to_date("event_time").alias("day")).distinct().collect()]
        if self.retained_from:
            first = self.retained_from()
            days = [day for day in days if day >= first]
        if not days:
            return
        events = on_days(self.read_log(), days)
        if self.keep_hourly:
            hourly = rollups.hourly_link_rollup(events).withColumn("hour_date", F.to_date("hour"))
            sinks.replace_partitions(sinks.gathered(hourly, "hour_date"), f"{self.out_dir}/hourly", ("hour_date",))
        if self.keep_daily:
            per_day = rollups.owner_day_aggregates(events).persist()
            try:
                daily = sinks.gathered(rollups.as_daily_rows(per_day), "date")
                sinks.replace_partitions(daily, f"{self.out_dir}/daily", ("date",))
                stored = self.snapshot_table().filter(F.col("snapshot_date").isin(days))
                created = stored.select("user_id", "snapshot_date", F.col("created_at").alias("first_created"))
                snapshots = rollups.as_snapshot_rows(per_day).join(created, ["user_id", "snapshot_date"], "left")
                snapshots = snapshots.withColumn("created_at", F.coalesce("first_created", "created_at")).drop("first_created")
                sinks.replace_partitions(sinks.gathered(snapshots, "snapshot_date"), f"{self.out_dir}/snapshots", ("snapshot_date",))
            finally:
                per_day.unpersist()

    def start(self, log_path: str, trigger_once: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(CLICK_LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(log_path).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.out_dir}/_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
        return writer.start()

    def hourly_table(self) -> DataFrame:
        return sinks.stored_or_empty(self.spark, f"{self.out_dir}/hourly", HOURLY_STORED).drop("hour_date")

    def daily_table(self) -> DataFrame:
        return sinks.stored_or_empty(self.spark, f"{self.out_dir}/daily", OWNER_DAILY_STATS)

    def snapshot_table(self) -> DataFrame:
        """Snapshots keep the created_at of their first write."""
        return sinks.stored_or_empty(self.spark, f"{self.out_dir}/snapshots", DAY_SNAPSHOTS)
