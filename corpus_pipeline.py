"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns one row per packed piece.

Stages tell rows apart by a number of their own, so documents without an id or
with the id of another are judged by themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.bpe import default_vocabulary
from clicktide.llm.common import read_table, staged
from clicktide.llm.near_duplicates import near_duplicates
from clicktide.llm.packing import pack_documents
from clicktide.llm.personal_data import mask_personal_data, train_tagger
from clicktide.llm.quality_model import score_quality
from clicktide.llm.quality_rules import judge_quality


ROW = "pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row number that is the same in every later reading.

    Rows read from files are numbered by their place there, so their texts need no
    second copy. Documents without a place of their own are stored with a number.
    """
    try:
        placed = docs.withColumn(ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        placed = None
    if placed is not None and placed.groupBy(ROW).count().filter("count > 1").isEmpty():
        return placed
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The documents with their row number as ``doc_id``."""
    return numbered.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _only(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row number is among the ``doc_id`` of ``rows``, as they came."""
    return numbered.join(rows.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def drop_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that break the fixed or the adaptive quality rules."""
    numbered = _numbered(docs)
    return _only(numbered, judge_quality(_by_row(numbered)).filter("kept"))


def drop_by_score(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects.

    It learns from the whole ``documents`` table, since few bad documents get as far as this stage.
    """
    labels, examples = (read_table(spark, tables_dir, name) for name in ("labels", "documents"))
    numbered = _numbered(docs)
    return _only(numbered, score_quality(_by_row(numbered), labels, examples=examples).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all others.

    Rows repeated in full are near duplicates too. Documents without words are in no group.
    """
    numbered = _numbered(docs)
    groups = near_duplicates(_by_row(numbered)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(numbered.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min_by(ROW, order).alias("doc_id"))
    return _only(numbered, first)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs, train_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_score),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
