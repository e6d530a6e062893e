"""Language identification in two steps: the family first, then the language in it.

A text is described by its letter sequences of one to four characters, hashed
into a fixed number of counts. Linear support vector machines vote one
against one: those between families decide the family, then those between its
languages decide the language. Closely related languages are thus told apart by
machines that saw nothing else. Each machine is fitted in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.common import read_table, slices, staged
from clicktide.llm.text_stats import mixed

# Languages by ISO 639 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
# Documents of each language to learn from, chosen by a hash of id and text.
TRAINING_ROWS = 400
HELD_OUT_PARTS = 5
SEQUENCES = (1, 2, 3, 4)
COUNT_BITS = 13
COUNTS = 1 << COUNT_BITS
CHUNK_CHARS = 1 << 20
PASSES = 12
PENALTY = 1.0
MACHINE = "level string, first string, second string, weights binary, bias double, scale double"


def family_of(language: str) -> str:
    """Family of a language code; regions such as in ``pt-BR`` don't matter."""
    return FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def describe(text: str) -> np.ndarray:
    """Hashed counts of letter sequences, damped and scaled to length 1.

    Digits and signs count as white space, which marks where words begin and end.
    """
    counts = np.zeros(COUNTS, np.float64)
    lowered = text.lower()
    for start in range(0, len(lowered), CHUNK_CHARS):
        # Chunks overlap, so that every sequence lies whole in one of them.
        part = lowered[max(0, start - max(SEQUENCES) + 1) : start + CHUNK_CHARS]
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        plain = codes < 128
        codes = np.where(plain & ((codes < 97) | (codes > 122)), np.uint64(32), codes)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        rolled = np.zeros(len(codes), np.uint64)
        for size in range(1, max(SEQUENCES) + 1):
            rolled = rolled[: len(codes) - size + 1] * np.uint64(0x110000) + codes[size - 1 :]
            if not len(rolled):
                break
            counts += np.bincount((mixed(rolled + np.uint64(size)) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=COUNTS)
    damped = np.sqrt(counts)
    return (damped / max(np.linalg.norm(damped), 1)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights, bias and scale of a linear support vector machine for labels 1 and -1.

    Dual coordinate descent with the hinge loss; the scarcer class weighs more.
    ``scale`` stretches margins so that the typical training row gets 3.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    cap = PENALTY * np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    length = (x**2).sum(1)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] + (1 - y[i] * (x[i] @ weights)) / length[i], 0), cap[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    margin = np.median(np.abs(x @ weights)) if len(x) else 0
    return weights[:-1].astype(np.float32), float(weights[-1]), 3 / max(margin, 1e-9)


def training_rows(docs: DataFrame, rows: int) -> DataFrame:
    """``lang``, ``text`` and ``rank`` of up to ``rows`` documents of each language that hold a letter.

    A count for each language first tells which share of its documents is
    needed, so that few texts are moved even if one language has most of them.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    # Twice the rows needed, since some have no letter.
    share = usable.groupBy("lang").agg((F.lit(2.0 * rows) / F.count("*")).alias("share"))
    hashed = usable.select("lang", "text", F.xxhash64("doc_id", "text").alias("place"))
    # One row per language, of which the driver keeps a list too; so no text moves to be joined.
    near = hashed.join(F.broadcast(share), "lang").filter(F.col("place").cast("double") / 2.0**63 < 2 * F.col("share") - 1)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return near.filter(F.col("text").rlike(r"\p{L}")).withColumn("rank", rank).filter(F.col("rank") <= rows).select("lang", "text", "rank")


def held_out() -> Column:
    """Documents never learned from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0, F.lit(False))


class LanguageModel:
    """Machines between families and between the languages of a family."""

    def __init__(self, languages: list[str], machines: list[dict]):
        self.languages = sorted(languages)
        self.families: dict[str, list[str]] = {}
        for language in self.languages:
            self.families.setdefault(family_of(language), []).append(language)
        self.column = {(m["level"], m["first"], m["second"]): k for k, m in enumerate(machines)}
        self.weights = np.stack([np.frombuffer(m["weights"], np.float32) for m in machines], 1) if machines else np.zeros((COUNTS, 0), np.float32)
        self.bias, self.scale = (np.array([m[name] for m in machines]) for name in ("bias", "scale"))

    def _choose(self, level: str, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name with most votes (then the largest sum of margins), and how sure its closest duel was."""
        votes = {name: [0, 0.0, np.inf] for name in names}
        for first, second in combinations(names, 2):
            margin = margins[self.column[level, first, second]]
            for name, value in ((first, margin), (second, -margin)):
                votes[name][0] += value > 0
                votes[name][1] += value
                votes[name][2] = min(votes[name][2], value)
        best = max(names, key=lambda name: votes[name][:2])
        return best, float(1 / (1 + np.exp(-votes[best][2])))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 without any letter or any language learned."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        margins = (describe(text) @ self.weights + self.bias) * self.scale
        family, sure = self._choose("family", sorted(self.families), margins)
        language, surer = self._choose("language", self.families[family], margins)
        return language, sure * surer


def train_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the texts and languages of at most ``rows`` documents for each language, a fifth of all held out."""
    sample = staged(training_rows(docs, rows), "language-rows")
    # One row per language.
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    # A language takes part in all duels of its family, with a fair share of the family's rows, and in those with its relatives.
    duels = []
    for first, second in combinations(sorted(families), 2):
        for family, sign in ((first, 1), (second, -1)):
            duels += [(lang, "family", first, second, sign, -(-rows // len(families[family]))) for lang in families[family]]
    for relatives in families.values():
        for first, second in combinations(relatives, 2):
            duels += [(first, "language", first, second, 1, rows), (second, "language", first, second, -1, rows)]
    if not duels:
        return LanguageModel(languages, [])

    def fit(table: pa.Table) -> pa.Table:
        x = np.stack([describe(text) for text in table["text"].to_pylist()])
        weights, bias, scale = fit_machine(x, table["sign"].to_numpy().astype(float))
        names = {name: table[name][:1].to_pylist() for name in ("level", "first", "second")}
        return pa.table(names | {"weights": [weights.tobytes()], "bias": [bias], "scale": [scale]})

    plan = docs.sparkSession.createDataFrame(duels, "lang string, level string, first string, second string, sign int, most int")
    machines = sample.join(plan, "lang").filter("rank <= most").groupBy("level", "first", "second").applyInArrow(fit, MACHINE)
    return LanguageModel(languages, [row.asDict() for row in machines.collect()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    Texts that are null or have no letter are ``und`` with score 0. Repeated
    rows give repeated results; other columns are ignored.
    """
    schema = "doc_id long, held_out boolean, lang_pred string, score double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for part in slices(batch) for text in part["text"].to_pylist()]
            names, scores = zip(*found, strict=True) if found else ((), ())
            columns = [batch["doc_id"], batch["held_out"], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(predict, schema)


def identify_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, train_languages(docs))
