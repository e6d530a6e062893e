"""Writes of this library's stored tables.

Tables are folders of Parquet, partitioned by a date column. Jobs never
rewrite a whole table: they compute the complete new content of the dates
they touch and replace those date partitions with Spark's dynamic partition
overwrite (files are staged and swapped in at job commit, so a job may read
the partitions it replaces). A date that must become empty is overwritten
with an empty frame, which removes its rows through the same writer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows to a table folder."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace exactly the partitions that ``df`` has rows for; leave all others."""
    if not partition_by:
        raise ValueError("replace_partitions needs partition columns; it never replaces a whole table")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def gathered(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt by a partition column, so that a partition is written as one file and not as one per task.

    Spark joins small partitions in one task and divides large ones among several.
    """
    return df.hint("rebalance", column)


def empty_partition(spark: SparkSession, path: str, column: str, value: str, schema: StructType) -> None:
    """Leave partition ``column=value`` of the table at ``path`` without rows."""
    data_schema = StructType([f for f in schema.fields if f.name != column])
    spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def empty_batches(spark: SparkSession, path: str, schema: StructType) -> None:
    """Leave a folder partitioned by ``batch_id`` without rows, in one job."""
    spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table folder written by these sinks with its declared schema; partition
    columns not in the schema are discovered by Spark and dropped here."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty one when the table has not been written yet."""
    try:
        return read_stored(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column string frame as text files into a new folder."""
    lines.write.text(path)
