"""Continuous click ingestion over the request table read as a stream.

Each micro-batch is admitted, enriched and deduplicated against the stored
log plus every event appended by other micro-batches, so deduplication has
no time limit (a key seen days earlier is still dropped). Logged keys live in
a bucketed key index (loaded once from the stored log, then one partition per
batch), so that join reads keys bucket by bucket instead of shuffling them.
Per batch it writes three outputs keyed by batch id:

* ``events``: the new events, partitioned by event date;
* ``counter_deltas``: new events per link, read back from ``events`` (folded
  and compacted every 100 batches);
* ``outcomes``: each admitted request id the stream has not counted before,
  with its request hour and whether it was ingested.

A replayed batch rewrites exactly its own partitions, and the checkpoint
resumes a stopped query at the first uncommitted batch, so nothing is lost
or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampType

from clicktide.operators import ingest as ops
from clicktide.schemas import CLICK_LOG, TRACK_REQUESTS
from clicktide.sources.key_index import KeyIndex
from clicktide.streaming.sinks import BatchTable, FoldedTable

EVENT_SCHEMA = StructType(list(CLICK_LOG.fields) + [StructField("event_date", DateType(), True)])
DELTA_SCHEMA = StructType([StructField("link_id", LongType(), True), StructField("added", LongType(), True)])
OUTCOME_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("hour", TimestampType(), True),
        StructField("ingested", BooleanType(), True),
    ]
)


class ClickIngestStream:
    """Ingest click requests continuously into an appended log folder."""

    def __init__(
        self, spark: SparkSession, links: DataFrame | Callable[[], DataFrame], stored_log: DataFrame, out_dir: str,
        key_index: KeyIndex | None = None, index_keys: bool = True,
    ):
        """``links`` may be a function that reads the link table: it is called for every
        batch, so that clicks on links created meanwhile are admitted.

        Batches are deduplicated against a bucketed key index: ``key_index`` if given
        (already holding the stored log's keys), else one kept under ``out_dir`` with as
        many buckets as the session's shuffle partitions, loaded from ``stored_log`` on
        first start. Each batch adds its new keys to the index. With ``index_keys``
        false, batches probe the stored log and earlier batches' events directly."""
        self.spark = spark
        self.read_links = links if callable(links) else lambda: links
        self.out_dir = out_dir.rstrip("/")
        self.stored_keys = stored_log.select("idempotency_key")
        if key_index is None and index_keys:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            key_index = KeyIndex(spark, f"{self.out_dir}/keys", buckets)
            if not key_index.has_log():
                key_index.load_log(stored_log)
        self.key_index = key_index
        self.events = BatchTable(spark, f"{self.out_dir}/events", EVENT_SCHEMA, ("event_date",), ("user_id", "id"))
        self.deltas = FoldedTable(spark, f"{self.out_dir}/counter_deltas", DELTA_SCHEMA, ["link_id"], {"added": "sum"})
        self.outcomes = BatchTable(spark, f"{self.out_dir}/outcomes", OUTCOME_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        links = self.read_links()
        enriched = ops.enriched_requests(batch, links)
        if self.key_index is not None:
            fresh = ops.new_events(enriched, self.key_index.keys_except(batch_id))
        else:
            known = self.stored_keys.unionByName(self.events.others(batch_id).select("idempotency_key"))
            fresh = ops.new_events(enriched, known, probe_with_batch_keys=True)
        self.events.write(fresh.withColumn("event_date", F.to_date("event_time")), batch_id)
        written = self.events.of(batch_id)
        if self.key_index is not None:
            self.key_index.add_batch(written.select("idempotency_key"), batch_id)
        self.deltas.write(written.groupBy("link_id").agg(F.count("*").alias("added")), batch_id)
        # Outcomes need only which requests were admitted and which of them became events.
        counted = self.outcomes.others(batch_id).select("request_id")
        admitted = (
            ops.admit_requests(batch.select("request_id", "request_time", "link_id_raw"), links)
            .select("request_id", F.date_trunc("hour", "request_time").alias("hour"))
            .dropDuplicates(["request_id"])
            .join(counted, "request_id", "left_anti")
        )
        ingested = written.select(F.col("id").alias("request_id"), F.lit(True).alias("ingested"))
        outcome = admitted.join(ingested, "request_id", "left").select(
            "request_id", "hour", F.coalesce("ingested", F.lit(False)).alias("ingested")
        )
        self.outcomes.write(outcome, batch_id)

    def start(self, requests_path: str, trigger_once: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(TRACK_REQUESTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(requests_path)
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.out_dir}/_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def appended_events(self) -> DataFrame:
        return self.events.read().select(*CLICK_LOG.fieldNames())

    def link_counters(self, links: DataFrame) -> DataFrame:
        """Lifetime counters: stored counter plus every batch's new events."""
        return ops.add_to_counters(links, self.deltas.current())

    def outcome_counts(self) -> DataFrame:
        rows = self.outcomes.read()
        return rows.groupBy("hour").agg(
            F.count_if(F.col("ingested")).alias("ingested"), F.count_if(~F.col("ingested")).alias("deduplicated")
        )
