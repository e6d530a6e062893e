"""Idempotency keys of the click log as a bucketed table.

Ingestion deduplicates every batch against all logged keys. Read from plain
files, that anti-join shuffles the key column of the whole retained log for
every batch. Stored bucketed by key (hash of the key into ``buckets`` files
per partition, sorted by key), the keys are read bucket by bucket and never
shuffled; when the session's shuffle partitions equal the bucket count, the
batch's own shuffle by key lines up with the buckets and the join has no
exchange at all.

The bucket count is stored beside the table when it is created. A later process
uses the stored count, whatever its own settings are, because files bucketed by
one count cannot be read by another.

The table is partitioned by ``batch_id`` (the stored log's keys are batch
-1): a batch reads the keys of all other batches, whatever their order, and
writing its keys replaces just its own partition, so a replayed batch sees and
writes the same.
Every ``compact_every`` batches the keys of the batches since the previous
compaction are written once more into one segment partition (id -(N+2) for
batch N); later batches read the stored log's partition, the segments and the
few batches after the last one, in the same bucketed table, so the join still
needs no exchange and a batch reads a handful of partitions instead of one per
batch. Earlier partitions are left in place.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "idempotency_key"
BASE_BATCH = -1


def _compacted_id(upto: int) -> int:
    """Partition id holding every key of batches up to ``upto`` (below the stored log's -1)."""
    return -(upto + 2)


class KeyIndex:
    """Logged idempotency keys in a table bucketed by key and partitioned by batch."""
    def __init__(self, spark: SparkSession, path: str, buckets: int, compact_every: int = 100):
        """``compact_every``: every so many batches, the keys of all batches so far are
        rewritten into one partition, so a batch reads a bounded number of partitions."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = self._stored_buckets(buckets)
        self.compact_every = compact_every
        self.table = "click_keys_" + hashlib.sha1(self.path.encode()).hexdigest()[:12]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({KEY} STRING, batch_id BIGINT) USING parquet "
            f"PARTITIONED BY (batch_id) CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.path}'"
        )
        try:
            spark.catalog.recoverPartitions(self.table)
        except Exception as err:
            if "does not exist" not in str(err):
                raise

    def _stored_buckets(self, wanted: int) -> int:
        """The count the table was created with; ``wanted`` is stored for a new table."""
        layout = f"{self.path}_layout"
        try:
            return self.spark.read.schema("buckets int").parquet(layout).first()["buckets"]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        self.spark.createDataFrame([(wanted,)], "buckets int").coalesce(1).write.parquet(layout)
        return wanted

    def _compactions(self) -> list[int]:
        """Batches up to which keys were compacted (from the catalog's partition list)."""
        return sorted(-i - 2 for i in self._partition_ids() if i <= _compacted_id(0))

    def keys_except(self, batch_id: int) -> DataFrame:
        """Keys of the stored log and of every batch but ``batch_id``: compacted
        segments where they do not hold that batch, single batches elsewhere."""
        ids, since = F.col("batch_id"), -1
        keep = ids == BASE_BATCH
        for upto in self._compactions():
            if since < batch_id <= upto:
                keep = keep | ((ids > since) & (ids <= upto) & (ids != batch_id))
            else:
                keep = keep | (ids == _compacted_id(upto))
            since = upto
        keep = keep | ((ids > since) & (ids != batch_id))
        return self.spark.table(self.table).filter(keep & F.col(KEY).isNotNull()).select(KEY)

    def add_batch(self, keys: DataFrame, batch_id: int) -> None:
        """Store a batch's new keys; every ``compact_every`` batches, merge the batches
        since the previous compaction into one segment (the stored log's partition is
        never rewritten, so a compaction costs only the recent batches' keys). A batch
        that arrives after its segment was written is added to that segment."""
        self.put(keys, batch_id)
        ends = self._compactions()
        if self.compact_every and batch_id % self.compact_every == 0 and batch_id > max(ends, default=0):
            ends.append(batch_id)
        upto = next((end for end in ends if end >= batch_id), None)
        if upto is not None:
            since = max((end for end in ends if end < upto), default=-1)
            ids = F.col("batch_id")
            self.put(self.spark.table(self.table).filter((ids > since) & (ids <= upto)).select(KEY), _compacted_id(upto))

    def put(self, keys: DataFrame, batch_id: int) -> None:
        """Store keys as partition ``batch_id``, replacing that partition's earlier write if any."""
        self._replace(keys.select(KEY).withColumn("batch_id", F.lit(batch_id).cast("long")))

    def _replace(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` belong to.

        Rows are dealt by key as the buckets are, so each bucket is one file however many tasks made the rows.
        """
        # insertInto follows the session setting, not a write option; set it for this write only.
        conf = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(conf)
        self.spark.conf.set(conf, "dynamic")
        try:
            rows.repartition(self.buckets, KEY).write.insertInto(self.table, overwrite=True)
        finally:
            self.spark.conf.set(conf, previous)

    @classmethod
    def stored(cls, spark: SparkSession, path: str) -> KeyIndex | None:
        """The index that an earlier run created at ``path``, if any."""
        try:
            buckets = spark.read.schema("buckets int").parquet(f"{path.rstrip('/')}_layout").first()["buckets"]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return None
        return cls(spark, path, buckets)

    def remove(self, keys: DataFrame) -> None:
        """Free ``keys``, so that they count as new again.

        Only partitions that hold some of them are rewritten. Each gets one row without
        a key, because a partition is replaced only if it has rows to write.
        """
        stored = self.spark.table(self.table)
        # One row per partition of the index.
        holding = [r["batch_id"] for r in stored.join(keys, KEY, "left_semi").select("batch_id").distinct().collect()]
        if holding:
            kept = stored.filter(F.col("batch_id").isin(holding) & F.col(KEY).isNotNull()).join(keys, KEY, "left_anti")
            marks = self.spark.createDataFrame([(None, i) for i in holding], f"{KEY} string, batch_id long")
            self._replace(kept.select(KEY, "batch_id").unionByName(marks))

    def load_log(self, log: DataFrame) -> None:
        """Index the stored log's keys (as batch -1)."""
        self.put(log.select(KEY), BASE_BATCH)

    def _partition_ids(self) -> list[int]:
        return [int(r[0].split("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()]

    def has_log(self) -> bool:
        """Whether the stored log's keys were indexed already (a restarted stream)."""
        return BASE_BATCH in self._partition_ids()
