"""Bring the click log and every table derived from it up to date in one run.

A run expires old events, ingests new requests, advances link counters, and
computes the touched hours and owner-days again. Each finished step is recorded.
A run that was stopped continues after its last recorded step when it is
started again with the same id, and leaves the same tables as a run without a stop:

* log, key index and counter deltas are written under the run's id, so
  repeating a step replaces what it wrote before;
* rollups are merged into files of the run first, with each row marked as inserted,
  updated or untouched. Only then are the table's partitions replaced, from those files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from clicktide.operators import recovery, rollups
from clicktide.operators.ingest import admit_requests
from clicktide.plans.batch_jobs import DAILY_KEYS, HOURLY_KEYS, SNAPSHOT_KEYS, sweep_retention
from clicktide.plans.common import Tables
from clicktide.plans.ingest import NEW_EVENTS
from clicktide.plans.recovery import RETENTION_AS_OF
from clicktide.plans.rollups import OWNER_DAY_SQL
from clicktide.schemas import CLICK_LOG, DAY_SNAPSHOTS, OWNER_DAILY_STATS, WORKER_RUNS
from clicktide.session import fresh_dir
from clicktide.sources import sinks
from clicktide.streaming.ingest import EVENT_SCHEMA, ClickIngestStream
from clicktide.streaming.rollups import HOURLY_STORED, on_days
from clicktide.streaming.sinks import BatchTable

IMPORT_RUN = 0
WHOLE_LOG_DAYS = 36_500
# Ending of the folder with a merge's new rows, beside the folder with its result.
MEASURES = "-measures"
STEPS = StructType(
    [StructField("run_id", LongType()), StructField("step", StringType()), StructField("rows", LongType()),
     StructField("path", StringType()), StructField("finished_at", TimestampType())]
)
# Links and hours that got new events in a run, with the number of events.
TOUCHED = StructType(
    [StructField("user_id", LongType()), StructField("link_id", LongType()), StructField("hour", TimestampType()), StructField("events", LongType())]
)
# Stored tables with their schema, date column, keys, and columns that keep their first value.
ROLLUPS = {
    "hourly": (HOURLY_STORED, "hour_date", HOURLY_KEYS, ()),
    "daily": (OWNER_DAILY_STATS, "date", DAILY_KEYS, ()),
    "snapshots": (DAY_SNAPSHOTS, "snapshot_date", SNAPSHOT_KEYS, ("created_at",)),
}

# Views of the run's input take the place of the tables that the shared statements read.
REFRESH_ANALYTICS_SQL = f"""WITH
cutoff AS (SELECT TIMESTAMPTZ '{RETENTION_AS_OF}+00' - INTERVAL 90 DAY AS since),
track_requests AS (FROM main.track_requests UNION ALL BY NAME FROM main.burst_requests),
click_log AS (SELECT * FROM main.click_log WHERE event_time >= (SELECT since FROM cutoff)),
{NEW_EVENTS},
touched AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM fresh
  WHERE date_trunc('day', event_time) >= (SELECT since FROM cutoff)),
after_run AS (
  WITH all_events AS (
    SELECT id, user_id, link_id, ip_address, event_time FROM click_log
    UNION ALL SELECT request_id, user_id, link_id, ip_address, event_time FROM fresh),
  {OWNER_DAY_SQL.replace("FROM click_log", "FROM all_events")}
  SELECT * FROM owner_day)
SELECT user_id, date, total_clicks, unique_visitors, top_link_id, top_link_clicks, now() AS updated_at
FROM after_run JOIN touched USING (user_id, date)
UNION ALL
SELECT user_id, date, total_clicks, unique_visitors, top_link_id, top_link_clicks, updated_at
FROM owner_daily_stats s
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.user_id = s.user_id AND t.date = s.date)"""


HOT_LINK_LOAD_SQL = f"""WITH
track_requests AS (FROM main.burst_requests),
{NEW_EVENTS},
all_events AS (
  SELECT link_id, ip_address, event_time FROM click_log UNION ALL SELECT link_id, ip_address, event_time FROM fresh),
load AS (
  SELECT min(user_id) AS user_id, link_id, date_trunc('hour', request_time) AS hour, count(DISTINCT request_id) AS requests
  FROM admitted GROUP BY ALL)
SELECT user_id, link_id, hour, requests,
       (SELECT count(*) FROM fresh f WHERE f.link_id = l.link_id AND date_trunc('hour', f.event_time) = l.hour) AS new_clicks,
       (SELECT count(*) FROM all_events e WHERE e.link_id = l.link_id AND date_trunc('hour', e.event_time) = l.hour) AS click_count,
       (SELECT count(DISTINCT ip_address) FROM all_events e WHERE e.link_id = l.link_id AND date_trunc('hour', e.event_time) = l.hour) AS unique_visitors
FROM load l"""


def _utc(time: dt.datetime) -> dt.datetime:
    """A recorded time; those read back from storage are in local time without a zone."""
    return time.astimezone(dt.timezone.utc)


class AnalyticsStore:
    """The click log and its derived tables in one folder, refreshed run by run."""

    def __init__(self, spark: SparkSession, path: str, links: Callable[[], DataFrame]):
        """``links`` reads the link table; each run sees the links that exist by then."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.links = links
        self.events = BatchTable(spark, f"{self.path}/events", EVENT_SCHEMA, ("event_date",), ("user_id", "id"))
        self.touched = BatchTable(spark, f"{self.path}/touched", TOUCHED)
        self.audits = BatchTable(spark, f"{self.path}/worker_runs", WORKER_RUNS)
        self.done: dict[int, dict[str, dict]] = {}

    def log(self) -> DataFrame:
        """All events, with ``event_date`` to prune folders."""
        return self.events.read().drop("batch_id")

    def table(self, name: str) -> DataFrame:
        """The stored ``hourly``, ``daily`` or ``snapshots`` table."""
        return sinks.stored_or_empty(self.spark, f"{self.path}/{name}", ROLLUPS[name][0])

    def link_counters(self) -> DataFrame:
        """The link table with the new events of all runs added to its counters."""
        return self._ingestion().link_counters(self.links())

    def steps(self, run_id: int) -> dict[str, dict]:
        """The finished steps of a run."""
        rows = sinks.stored_or_empty(self.spark, f"{self.path}/steps", STEPS).filter(F.col("run_id") == run_id)
        return {row["step"]: row.asDict() for row in rows.collect()}

    def _step(self, run_id: int, name: str, work: Callable[[], int | str | None]) -> dict:
        """Do a step unless it is recorded as finished; ``work`` returns a number of rows or a path to record."""
        if run_id not in self.done:
            self.done[run_id] = self.steps(run_id)
        steps = self.done[run_id]
        if name not in steps:
            found = work()
            rows, path = (None, found) if isinstance(found, str) else (found, None)
            done = {"run_id": run_id, "step": name, "rows": rows, "path": path, "finished_at": dt.datetime.now(dt.timezone.utc)}
            sinks.append(self.spark.createDataFrame([done], STEPS).coalesce(1), f"{self.path}/steps")
            steps[name] = done
        return steps[name]

    def import_tables(self, log: DataFrame, daily: DataFrame) -> None:
        """Copy an existing log and daily table into the store, once."""
        dated = log.select(*CLICK_LOG.fieldNames(), F.to_date("event_time").alias("event_date"))
        self._step(IMPORT_RUN, "import log", lambda: self.events.write(dated, IMPORT_RUN))
        self._step(IMPORT_RUN, "import daily", lambda: sinks.replace_partitions(daily, f"{self.path}/daily", ("date",)))

    def _ingestion(self) -> ClickIngestStream:
        return ClickIngestStream(self.spark, self.links, self.log(), self.path)

    def refresh(self, requests: DataFrame, run_id: int, as_of: str, days: int = recovery.RETENTION_DAYS) -> dict:
        """Do all steps of run ``run_id`` (from 1 on) that are not finished, and report their numbers.

        Events older than ``as_of`` less ``days`` go first, and their keys count as
        new again. Hours and owner-days that begin before that time have lost
        events; their stored rows stay as they are.
        """
        expired = self._step(run_id, "count expired", lambda: recovery.expired(self.log(), as_of, days).count())
        self._step(run_id, "expire", lambda: sweep_retention(self.spark, self.path, as_of, days))
        self._step(run_id, "start", lambda: None)
        handled = self._step(run_id, "ingest", lambda: self._ingest(requests, run_id))
        added = self._step(run_id, "count new", lambda: self._count_new(run_id))
        cutoff = dt.datetime.fromisoformat(recovery.retention_cutoff(as_of, days) + "+00:00")
        seconds = (_utc(handled["finished_at"]) - _utc(self.done[run_id]["start"]["finished_at"])).total_seconds()
        result = {"expired": expired["rows"], "requests": handled["rows"], "new_events": added["rows"]}
        result["requests_per_second"] = handled["rows"] / max(seconds, 0.001)
        for name in ROLLUPS:
            merged = self._step(run_id, f"merge {name}", lambda name=name: self._merged(name, run_id, cutoff))
            self._step(run_id, f"store {name}", lambda name=name, merged=merged: self._store(name, merged["path"]))
            result[name] = self._changes(name, merged["path"])
        self._step(run_id, "audit", lambda: self._audit(run_id, as_of, result))
        return result

    def _ingest(self, requests: DataFrame, run_id: int) -> int:
        """Ingest the requests, counted by the job that reads them."""
        seen = Observation()
        self._ingestion().process(requests.observe(seen, F.count(F.lit(1)).alias("requests")), run_id)
        return seen.get["requests"]

    def _count_new(self, run_id: int) -> int:
        """Number of a run's new events, stored per link and hour so that merges need not read the events again."""
        hour = F.date_trunc("hour", "event_time").alias("hour")
        self.touched.write(self.events.of(run_id).groupBy("user_id", "link_id", hour).agg(F.count("*").alias("events")), run_id)
        return self.touched.of(run_id).agg(F.sum("events")).first()[0] or 0

    def _merged(self, name: str, run_id: int, cutoff: dt.datetime) -> str:
        """Write the touched dates of a table with their new rows to a folder of the run; returns the folder."""
        schema, date, keys, keep = ROLLUPS[name]
        start = F.date_trunc("hour" if name == "hourly" else "day", "hour")
        whole = self.touched.of(run_id).filter(start >= F.lit(cutoff)).withColumn("date", F.to_date("hour"))
        # At most one row per day of the retained log.
        days = [row["date"] for row in whole.select("date").distinct().collect()]
        folder = f"{self.path}/runs/{run_id}/{name}-{uuid.uuid4().hex[:12]}"
        stored = self.table(name).filter(F.col(date).isin(days)).withColumn("change", F.lit(None).cast("string"))
        fresh = self._fresh(name, run_id, whole, days, f"{folder}{MEASURES}") if days else stored
        known = stored.select(*keys).distinct().withColumn("known", F.lit(True))
        marked = fresh.drop("change").join(known, keys, "left").withColumn("change", F.when(F.col("known"), "updated").otherwise("inserted"))
        recovery.upsert(stored, marked, keys, keep).write.parquet(folder)
        return folder

    def _fresh(self, name: str, run_id: int, touched: DataFrame, days: list[dt.date], path: str) -> DataFrame:
        """Rows of the touched hours or owner-days, from all their events in the log.

        A merge reads them several times, so they are computed once and written to
        ``path``. Snapshots take the owner-days that the daily table's merge wrote.
        """
        if name == "snapshots":
            per_day = self.spark.read.parquet(f"{self.done[run_id]['merge daily']['path']}{MEASURES}")
            return rollups.as_snapshot_rows(per_day)
        # Whole days are aggregated before the rest is dropped: joining the groups needs no shuffle of raw events.
        log = on_days(self.log(), days)
        if name == "hourly":
            groups = touched.select("link_id", "hour").distinct()
            rows = rollups.hourly_link_rollup(log).join(groups, ["link_id", "hour"], "left_semi")
            rows.withColumn("hour_date", F.to_date("hour")).write.parquet(path)
            return self.spark.read.parquet(path)
        groups = touched.select("user_id", "date").distinct()
        rollups.owner_day_aggregates(log).join(groups, ["user_id", "date"], "left_semi").write.parquet(path)
        return rollups.as_daily_rows(self.spark.read.parquet(path))

    def _read_merged(self, name: str, folder: str) -> DataFrame:
        return self.spark.read.schema(StructType([*ROLLUPS[name][0].fields, StructField("change", StringType())])).parquet(folder)

    def _store(self, name: str, folder: str) -> None:
        sinks.replace_partitions(self._read_merged(name, folder).drop("change"), f"{self.path}/{name}", (ROLLUPS[name][1],))

    def _changes(self, name: str, folder: str) -> dict[str, int]:
        counts = self._read_merged(name, folder).groupBy("change").count().collect()
        found = {row["change"]: row["count"] for row in counts}
        return {change: found.get(change, 0) for change in ("inserted", "updated")}

    def _audit(self, run_id: int, as_of: str, result: dict) -> None:
        """One row for the hourly and one for the daily rollup."""
        steps, rows = self.done[run_id], []
        for worker, name in (("hourly_aggregator", "hourly"), ("daily_aggregator", "daily")):
            inserted, updated = result[name]["inserted"], result[name]["updated"]
            times = steps["count new" if name == "hourly" else "store hourly"]["finished_at"], steps[f"store {name}"]["finished_at"]
            rows.append((worker, dt.date.fromisoformat(as_of[:10]), "succeeded", inserted, updated, inserted + updated, *times, ""))
        self.audits.write(self.spark.createDataFrame(rows, WORKER_RUNS), run_id)


def refresh_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table after old events expired and all requests, load test included, were ingested."""
    t = Tables(spark, root)
    store = AnalyticsStore(spark, fresh_dir(spark, "analytics"), lambda: t.link_catalog)
    store.import_tables(t.click_log, t.owner_daily_stats)
    store.refresh(t.track_requests.unionByName(t.burst_requests), 1, RETENTION_AS_OF)
    return store.table("daily")


def load_by_hour(store: AnalyticsStore, requests: DataFrame, links: DataFrame, run_id: int) -> DataFrame:
    """Admitted requests of a run per link and hour, beside its new events and the hour's clicks and visitors."""
    hour = F.date_trunc("hour", "request_time").alias("hour")
    admitted = admit_requests(requests.select("request_id", "request_time", "link_id_raw"), links)
    load = admitted.groupBy("link_id", hour).agg(F.min("user_id").alias("user_id"), F.count_distinct("request_id").alias("requests"))
    event_hour = F.date_trunc("hour", "event_time").alias("hour")
    new = store.events.of(run_id).groupBy("link_id", event_hour).agg(F.count("*").alias("new_clicks"))
    log = store.log().withColumn("hour", event_hour).join(load.select("link_id", "hour"), ["link_id", "hour"], "left_semi")
    measures = rollups.hourly_link_rollup(log).select("link_id", "hour", "click_count", "unique_visitors")
    joined = load.join(new, ["link_id", "hour"], "left").join(measures, ["link_id", "hour"], "left")
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("new_clicks", "click_count", "unique_visitors")]
    return joined.select("user_id", "link_id", "hour", "requests", *counts)


def hot_link_load(spark: SparkSession, root: str) -> DataFrame:
    """Per link and hour of a load test: requests, new clicks, and the hour's measures after it was ingested."""
    t = Tables(spark, root)
    store = AnalyticsStore(spark, fresh_dir(spark, "load-test"), lambda: t.link_catalog)
    store.import_tables(t.click_log, t.owner_daily_stats)
    # The load test runs against the whole log.
    store.refresh(t.burst_requests, 1, RETENTION_AS_OF, days=WHOLE_LOG_DAYS)
    return load_by_hour(store, t.burst_requests, t.link_catalog, 1)
