"""Typed scans of the service's tables.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of files,
possibly partitioned). It is read with its declared schema, never inferred, so
every job sees the same types whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Partition columns kept when a table folder is partitioned by them, so that
# filters on them prune folders.
PRUNING_COLUMNS = ("event_date",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema.

    A folder partitioned by ``event_date`` keeps that column (time filters use it
    to prune); other partition columns of a folder (such as a batch id) are dropped.
    """
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    extra = [c for c in PRUNING_COLUMNS if c in df.columns and c not in schema.fieldNames()]
    return df.select(*schema.fieldNames(), *extra)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read table ``name`` from a JDBC source with its declared schema.

    With ``split_column`` (a numeric key such as ``id``) and bounds, Spark issues
    ``partitions`` range queries in parallel instead of one query in one task.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split_column:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions or spark.sparkContext.defaultParallelism))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])
