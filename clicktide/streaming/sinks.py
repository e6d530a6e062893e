"""Micro-batch outputs keyed by batch id.

A stream's output folder holds one partition per micro-batch
(``batch_id=N``, optionally under other partition columns). Writing uses
dynamic partition overwrite, so re-running batch N after a crash replaces
batch N's files and nothing else: the sink is idempotent per batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def with_batch(schema: StructType) -> StructType:
    """``schema`` with a trailing batch id column."""
    return StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])


def source_path(root: str, name: str) -> str:
    """Path pattern a file stream can watch for table ``name``: matches the table
    whether it is a single Parquet file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


class BatchTable:
    """A folder of micro-batch outputs with a fixed schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ):
        """``sort_by`` orders rows within each written file, so Parquet row-group
        statistics on those columns let readers skip data."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def read(self) -> DataFrame:
        """All rows written so far; a folder no batch has written yet reads as empty."""
        try:
            return self.spark.read.schema(with_batch(self.schema)).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], with_batch(self.schema))

    def others(self, batch_id: int) -> DataFrame:
        """Rows of every batch but ``batch_id``."""
        return self.read().filter(F.col(BATCH) != batch_id)

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by earlier micro-batches."""
        return self.read().filter(F.col(BATCH) < batch_id)

    def of(self, batch_id: int) -> DataFrame:
        return self.read().filter(F.col(BATCH) == batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(batch_id).cast("long"))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, BATCH)
            .parquet(self.path)
        )

    def latest_by_key(self, keys: list[str], first_written: tuple[str, ...] = ()) -> DataFrame:
        """Current table: per key, the row of the latest batch; columns in
        ``first_written`` keep their value from the key's first batch."""
        rows = self.read()
        values = [c for c in self.schema.fieldNames() if c not in keys]
        aggs = [F.max_by(F.struct(*values), BATCH).alias("_last")]
        aggs += [F.min_by(F.col(c), BATCH).alias(f"_first_{c}") for c in first_written]
        merged = rows.groupBy(*keys).agg(*aggs)
        return merged.select(
            *keys,
            *[F.col(f"_first_{c}").alias(c) if c in first_written else F.col(f"_last.{c}").alias(c) for c in values],
        ).select(*self.schema.fieldNames())

    def latest_version(self) -> DataFrame:
        """Rows of the most recent batch that wrote any (a versioned state snapshot)."""
        rows = self.read()
        newest = rows.select(F.max(BATCH)).scalar()
        return rows.filter(F.col(BATCH) == newest).drop(BATCH)

    def version_before(self, batch_id: int) -> DataFrame:
        rows = self.before(batch_id)
        newest = rows.select(F.max(BATCH)).scalar()
        return rows.filter(F.col(BATCH) == newest).drop(BATCH)


def rank_within(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """The first ``k`` rows per group in ``order``."""
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


class FoldedTable:
    """Per-batch increments whose current value per key is an associative fold
    (sums, maxima, minima), compacted every ``every`` batches.

    Increments go to ``<path>/batches`` (one partition per batch). Every
    ``every``-th batch also writes the fold of everything up to it to
    ``<path>/compacted`` partition ``upto=N``; a partition appears only when its
    write commits. Readers fold the newest compacted partition with the
    increments after it, so reads stay proportional to the batches since the
    last compaction. Replaying batch N recomputes the same increments and the
    same fold, so it neither loses nor double-counts anything; earlier partitions
    are left in place.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 folds: dict[str, str], every: int = 100):
        self.spark = spark
        self.keys = keys
        self.folds = folds
        self.every = every
        self.schema = schema
        self.batches = BatchTable(spark, f"{path.rstrip('/')}/batches", schema)
        compacted_schema = StructType(list(schema.fields) + [StructField("upto", LongType(), True)])
        self.compacted_path = f"{path.rstrip('/')}/compacted"
        self.compacted_schema = compacted_schema

    def _fold(self, rows: DataFrame) -> DataFrame:
        aggs = [getattr(F, fn)(col).alias(col) for col, fn in self.folds.items()]
        return rows.groupBy(*self.keys).agg(*aggs).select(*self.schema.fieldNames())

    def _compacted(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.compacted_schema).parquet(self.compacted_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], self.compacted_schema)

    def _state(self, upto: int | None) -> DataFrame:
        """Fold of all increments with batch id <= upto (all when None)."""
        compacted = self._compacted()
        if upto is not None:
            compacted = compacted.filter(F.col("upto") <= upto)
        base_id = compacted.select(F.max("upto")).first()[0]
        increments = self.batches.read()
        if upto is not None:
            increments = increments.filter(F.col(BATCH) <= upto)
        if base_id is None:
            rows = increments.drop(BATCH)
        else:
            base = compacted.filter(F.col("upto") == base_id).drop("upto")
            rows = base.unionByName(increments.filter(F.col(BATCH) > base_id).drop(BATCH))
        return self._fold(rows)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.batches.write(df, batch_id)
        if self.every and batch_id > 0 and batch_id % self.every == 0:
            folded = self._state(batch_id - 1).unionByName(self.batches.of(batch_id).drop(BATCH))
            (
                self._fold(folded)
                .withColumn("upto", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(self.compacted_path)
            )

    def current(self) -> DataFrame:
        """Current value per key."""
        return self._state(None)
