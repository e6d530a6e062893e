"""Helpers shared by the text operators: reading, staging and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktide.session import fresh_dir

TEXT_BLOCK_CHARS = 4_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    Work done once stays done when executors are lost, and later joins see a
    plain scan instead of the whole lineage.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, make: Callable[[Iterable[dict]], Iterator[dict]], schema: str, batch_rows: int = 4096) -> DataFrame:
    """Apply ``make`` to each partition's rows (as dicts) inside the executors.

    Output rows are packed into Arrow batches of at most ``batch_rows`` rows,
    so neither side holds a whole partition.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch) for row in part.to_pylist())
        held = []
        for row in make(rows):
            held.append(row)
            if len(held) >= batch_rows:
                yield pa.RecordBatch.from_pylist(held, schema=target)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=target)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short zero-copy slices of a batch, so that few rows become Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def text_blocks(rows: Iterable[dict], column: str = "text", chars: int = TEXT_BLOCK_CHARS) -> Iterator[list[dict]]:
    """Group rows into lists of about ``chars`` characters of text; no row is split."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[column] or "")
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
