"""Rule-based quality filter whose thresholds follow the data.

Fixed rules catch very short and repetitive texts. Beyond them, what is normal
differs by language and source: so each measure is summarised in one quantile
sketch per (language, source), and a document is rejected if a measure lies far
above the usual range. Sketches merge, so each language and the whole corpus
have one too, and the strictest of the three ranges counts: a source full of
junk cannot make junk usual. A source with few documents has no range of its
own, and a hot source costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged
from clicktide.llm.text_stats import SYMBOLS, WordHashes, repeated_lines, repeated_words, word_characters, word_codes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A fence is the upper quartile plus this many times the range from the median to it, and at least the slack.
FENCE_RANGES = 6.0
# Measures (shares of words or characters) with the smallest distance from the quartile that counts as unusual.
SLACK = {"symbol_share": 0.05, "dup_line_share": 0.3, "capital_share": 0.3}
QUANTILES = (0.5, 0.75)
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"


def text_counts(docs: DataFrame, keep: str) -> DataFrame:
    """The counts of every text next to the columns named in the schema text ``keep``; null texts count as empty."""
    kept = [part.split()[0] for part in keep.split(",")]

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        hashes = WordHashes()
        for row in rows:
            text = row["text"] or ""
            codes = word_codes(text, hashes)
            yield {name: row[name] for name in kept} | {
                "n_words": len(codes),
                "word_chars": word_characters(text),
                "n_symbols": sum(map(text.count, SYMBOLS)),
                "n_dup_lines": repeated_lines(text),
                "n_repeat_words": repeated_words(codes),
                "n_lines": text.count("\n") + 1,
                "n_capitals": sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            }

    return map_rows(docs.select(*kept, "text"), make, f"{keep}, {COUNTS}")


def share(part: str, whole: str) -> Column:
    """One count as a share of another; 0 if there is nothing to share."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def fence(sketch: str, slack: float) -> Column:
    """The largest usual value by one sketch."""
    middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in QUANTILES)
    return upper + F.greatest(F.lit(slack), FENCE_RANGES * (upper - middle))


def adaptive_fences(measured: DataFrame) -> DataFrame:
    """Per language and source, the largest usual value of every measure (``fence_<measure>``).

    It is the smallest of those of the source, its language and all documents.
    """
    sketch = [F.kll_sketch_agg_double(m).alias(m) for m in SLACK]
    groups = staged(measured.groupBy("lang", "source").agg(*sketch), "sketches")
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in SLACK])
    corpus = languages.agg(*[F.kll_merge_agg_double(f"lang_{m}").alias(f"all_{m}") for m in SLACK])
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(corpus))
    fences = []
    for m, slack in SLACK.items():
        fences.append(F.least(fence(m, slack), fence(f"lang_{m}", slack), fence(f"all_{m}", slack)).alias(f"fence_{m}"))
    return staged(joined.select("lang", "source", *fences), "fences")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated
    five-word windows. The other documents are kept unless a measure exceeds
    its group's fence. Null languages and sources form groups of their own;
    null and empty texts fail; repeated rows are judged alike.
    """
    counted = staged(text_counts(docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"), "doc_id long, lang string, source string"), "counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = (
        counted.withColumn("base_failed", failed)
        .withColumn("symbol_share", share("n_symbols", "word_chars"))
        .withColumn("dup_line_share", share("n_dup_lines", "n_lines"))
        .withColumn("capital_share", share("n_capitals", "word_chars"))
    )
    fences = adaptive_fences(measured.filter(~F.col("base_failed"))).withColumnsRenamed({"lang": "f_lang", "source": "f_source"})
    same_group = F.col("lang").eqNullSafe(F.col("f_lang")) & F.col("source").eqNullSafe(F.col("f_source"))
    usual = F.lit(True)
    for m in SLACK:
        usual = usual & (F.col(m) <= F.col(f"fence_{m}"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return measured.join(fences, same_group, "left").select(*columns, kept.alias("kept"))


def judge_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
