"""Running click count per link with Structured Streaming state.

The aggregation is Spark's stateful streaming ``groupBy().count()``: partial
counts are combined per input partition before the shuffle into the state
store, so a hot link costs one state row, not one task's worth of events.
Update mode emits the links each batch changed; the sink keeps them by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicktide.schemas import CLICK_LOG
from clicktide.session import configure_streaming
from clicktide.streaming.sinks import BatchTable

COUNT_SCHEMA = StructType([StructField("link_id", LongType(), True), StructField("clicks", LongType(), True)])


class LinkCounterStream:
    """Running clicks per link, kept in Structured Streaming state."""
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.counts = BatchTable(spark, f"{self.out_dir}/counts", COUNT_SCHEMA)

    def process(self, changed: DataFrame, batch_id: int) -> None:
        self.counts.write(changed, batch_id)

    def start(self, log_path: str, trigger_once: bool = True, max_files_per_trigger: int | None = None):
        configure_streaming(self.spark)
        reader = self.spark.readStream.schema(CLICK_LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        counts = reader.parquet(log_path).groupBy("link_id").agg(F.count("*").alias("clicks"))
        writer = (
            counts.writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.out_dir}/_checkpoint")
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def table(self) -> DataFrame:
        return self.counts.latest_by_key(["link_id"])
