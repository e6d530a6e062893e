"""Service metrics kept current over the metric-update stream.

State is versioned by batch: batch N merges its updates into the state that
batch N-1 left (counter sums, the gauge update with the highest seq, the
1,024 latest timings per name) and writes the result as version N. A replay
of batch N recomputes version N from version N-1, so restarts change nothing;
each version is bounded by the number of names times 1,024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from clicktide.operators.metrics import NANOS, TRAILING_TIMINGS
from clicktide.schemas import METRIC_SAMPLES
from clicktide.streaming.sinks import BatchTable, rank_within

COUNTER_STATE = StructType([StructField("name", StringType(), True), StructField("total", LongType(), True)])
GAUGE_STATE = StructType(
    [StructField("name", StringType(), True), StructField("seq", LongType(), True), StructField("value", LongType(), True)]
)
TIMING_STATE = GAUGE_STATE
REPORT = StructType(
    [StructField("name", StringType(), True), StructField("kind", StringType(), True), StructField("value", DoubleType(), True)]
)


class MetricStream:
    """Counters, gauges and trailing timings kept current over metric updates."""
    def __init__(self, spark: SparkSession, out_dir: str, keep: int = TRAILING_TIMINGS):
        self.spark = spark
        self.keep = keep
        self.out_dir = out_dir.rstrip("/")
        self.counters = BatchTable(spark, f"{self.out_dir}/counters", COUNTER_STATE)
        self.gauges = BatchTable(spark, f"{self.out_dir}/gauges", GAUGE_STATE)
        self.timings = BatchTable(spark, f"{self.out_dir}/timings", TIMING_STATE)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counters = batch.filter(F.col("kind") == "counter").select("name", F.col("value").alias("total"))
        merged = self.counters.version_before(batch_id).unionByName(counters)
        self.counters.write(merged.groupBy("name").agg(F.sum("total").alias("total")), batch_id)

        gauges = batch.filter(F.col("kind") == "gauge").select("name", "seq", "value")
        merged = self.gauges.version_before(batch_id).unionByName(gauges)
        last = merged.groupBy("name").agg(F.max_by(F.struct("seq", "value"), "seq").alias("g"))
        self.gauges.write(last.select("name", "g.seq", "g.value"), batch_id)

        timings = batch.filter(F.col("kind") == "timing").select("name", "seq", "value")
        merged = self.timings.version_before(batch_id).unionByName(timings)
        self.timings.write(rank_within(merged, "name", F.col("seq").desc(), self.keep), batch_id)

    def start(self, samples_path: str, trigger_once: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(METRIC_SAMPLES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(samples_path).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.out_dir}/_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def report(self) -> DataFrame:
        counters = self.counters.latest_version().select("name", F.lit("counter").alias("kind"), F.col("total").cast("double").alias("value"))
        gauges = self.gauges.latest_version().select("name", F.lit("gauge").alias("kind"), F.col("value").cast("double").alias("value"))
        timings = self.timings.latest_version().groupBy("name").agg((F.avg("value") / NANOS).alias("value")).select(
            F.concat("name", F.lit("_seconds")).alias("name"), F.lit("timing").alias("kind"), "value"
        )
        return counters.unionByName(gauges).unionByName(timings)
