"""Collocations: phrases whose words meet more often than their parts suggest.

Phrases are counted one length after the other. A phrase can only be frequent
if its first and its last words are, so each scan skips phrases whose shorter
parts were rare; a bit table of fixed size tells it which those are. False hits in
the table cost time, not accuracy.

Within a task, phrases are counted in a trie of word ids. Below its upper words
hang containers, plain hash tables from the remaining words to a count; a
container that grows too large bursts into one more level of the trie. When the
trie is full, whole subtrees leave it as sorted runs. Phrases of a run that begin with
the same word and occur equally often share one row, which takes about half the
space of a row for each. Spark deals these rows to tasks by their first word; phrases
that begin with a very common word are divided among several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, slices, staged, text_blocks
from clicktide.llm.text_stats import mixed
from clicktide.session import configure

LONGEST = 3
LEAST_COUNT = 10
ABSORBED_PERCENT = 50
TOP_PHRASES = 2000
TOP_GROUPS = 32

ID_BITS = 21
IDS = 1 << ID_BITS
KEPT_WORDS = 1_000_000
TRIE_PHRASES = 1_000_000
BURST_PHRASES = 4096
BIT_TABLE = 1 << 27
BLOCK_CHARS = 12_000_000
BATCH_PHRASES = 1 << 15
COMMON_SHARE = 1000
SLOTS = 32

BREAK = b"\xff"
# A-Z become lower case, and the signs that end a piece become a byte that UTF-8 never holds.
LETTERS = bytes(range(65, 91))
ENDS = b".,;:!?\n\v\f\r"
PIECES = bytes.maketrans(LETTERS + ENDS, LETTERS.lower() + BREAK * len(ENDS))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a text in UTF-8, with a ``BREAK`` between pieces."""
    return text.translate(PIECES).replace(BREAK, b" \xff ").split()


def joined_codes(codes: list[np.ndarray]) -> np.ndarray:
    """One 64-bit code for each row of word codes."""
    total = np.zeros(len(codes[0]), np.uint64)
    for part in codes:
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + part)
    return total


class WordIds(dict):
    """Numbers words from 1 on and keeps a 64-bit code for each; 0 is the break between pieces."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.words = [BREAK]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        return number


class PhraseTrie:
    """Counts of phrases of ``length`` words, each phrase a number made of its word ids."""

    def __init__(self, length: int):
        self.length = length
        self.root: dict[int, dict] = {}
        self.size = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct phrases in ascending order."""
        self._add(self.root, phrases, counts, self.length)

    def _add(self, node: dict, tails: np.ndarray, counts: np.ndarray, words: int) -> None:
        """Add under an inner node, whose keys are word ids; ``words`` are left to place."""
        if words == 1:
            self._count(node, tails, counts)
            return
        shift = ID_BITS * (words - 1)
        heads = tails >> shift
        starts = np.flatnonzero(np.diff(heads, prepend=-1))
        tails = tails & ((1 << shift) - 1)
        for start, end, head in zip(starts.tolist(), [*starts[1:].tolist(), len(tails)], heads[starts].tolist(), strict=True):
            below = node.get(head)
            if below is None:
                below = node[head] = Container()
            if isinstance(below, Container):
                self._count(below, tails[start:end], counts[start:end])
                if len(below) > BURST_PHRASES and words > 2:
                    node[head] = self._burst(below, words - 1)
            else:
                self._add(below, tails[start:end], counts[start:end], words - 1)

    def _count(self, container: dict, tails: np.ndarray, counts: np.ndarray) -> None:
        before, known = len(container), container.get
        for tail, count in zip(tails.tolist(), counts.tolist(), strict=True):
            container[tail] = known(tail, 0) + count
        self.size += len(container) - before

    @staticmethod
    def _burst(container: Container, words: int) -> dict:
        """The inner node that replaces a container."""
        shift, node = ID_BITS * (words - 1), {}
        for tail, count in container.items():
            node.setdefault(tail >> shift, Container())[tail & ((1 << shift) - 1)] = count
        return node

    def _phrases(self, node: dict, prefix: bytes, left: int, words: list[bytes]) -> Iterator[tuple[bytes, int]]:
        """Phrases under a node with their counts; ``left`` words follow the prefix."""
        if left == 1:
            yield from ((prefix + words[tail], count) for tail, count in node.items())
        elif isinstance(node, Container):
            shifts = range(ID_BITS * (left - 1), -1, -ID_BITS)
            for tail, count in node.items():
                yield prefix + b" ".join([words[tail >> shift & (IDS - 1)] for shift in shifts]), count
        else:
            for head, below in node.items():
                yield from self._phrases(below, prefix + words[head] + b" ", left - 1, words)

    def spill(self, words: list[bytes], keep: int) -> Iterator[list[tuple[bytes, int]]]:
        """Take the largest subtrees out until at most ``keep`` phrases stay; each leaves as a sorted run."""
        if self.length == 1:
            if self.size > keep:
                run, self.root, self.size = sorted(self._phrases(self.root, b"", 1, words)), {}, 0
                yield run
            return
        for size, head in sorted(((self._size(below), head) for head, below in self.root.items()), reverse=True):
            if self.size <= keep:
                return
            self.size -= size
            yield sorted(self._phrases(self.root.pop(head), words[head] + b" ", self.length - 1, words))

    def _size(self, node: dict) -> int:
        return len(node) if isinstance(node, Container) else sum(map(self._size, node.values()))


class Container(dict):
    """A hash table from the last words of phrases to their count."""


class LanguageCounter:
    """Counts the phrases of one language, skipping those with a part that is not in the bit table."""

    def __init__(self, language: str, length: int, frequent: np.ndarray | None):
        self.salt = xxhash.xxh3_64_intdigest(language.encode())
        self.frequent = frequent
        self.codes = np.zeros(0, np.uint64)
        self.trie = PhraseTrie(length)
        self.ids = WordIds()

    def add(self, texts: Iterable[bytes]) -> None:
        number = self.ids.__getitem__
        words = [np.fromiter(map(number, [*words_of(text), BREAK]), np.int64) for text in texts]
        ids, length = np.concatenate(words), self.trie.length
        count = len(ids) - length + 1
        if count < 1:
            return
        places = [ids[k : k + count] for k in range(length)]
        whole = np.all([place > 0 for place in places], axis=0)
        if self.frequent is not None:
            new = [xxhash.xxh3_64_intdigest(word, self.salt) for word in self.ids.words[len(self.codes) :]]
            self.codes = np.concatenate([self.codes, np.array(new, np.uint64)])
            parts = self.codes[ids]
            good = in_table(self.frequent, joined_codes([parts[k : k + len(ids) - length + 2] for k in range(length - 1)]))
            whole &= good[:-1] & good[1:]
        phrases = places[0][whole]
        for place in places[1:]:
            phrases = phrases << ID_BITS | place[whole]
        if len(phrases):
            self.trie.add(*np.unique(phrases, return_counts=True))

    def spill(self, keep: int) -> Iterator[list[tuple[bytes, int]]]:
        """Sorted runs that leave the trie; word ids start anew once it is empty."""
        yield from self.trie.spill(self.ids.words, keep)
        if not self.trie.size:
            self.ids, self.codes = WordIds(), np.zeros(0, np.uint64)


def packed(run: list[tuple[bytes, int]], length: int, spread: bool) -> list[tuple[bytes, int, int, bytes]]:
    """``head``, ``slot``, ``f`` and ``tails`` of a run: phrases with the same three share a row, their other words a line each.

    All phrases of a run of ``length`` 2 or more begin with the same word. If it is to be ``spread``, they are dealt to slots.
    """
    if length == 1:
        return [(word, 0, count, b"") for word, count in run]
    head = run[0][0].partition(b" ")[0]
    start, tails = len(head) + 1, {}
    for phrase, count in run:
        tail = phrase[start:]
        tails.setdefault((xxhash.xxh3_64_intdigest(tail) % SLOTS if spread else 0, count), []).append(tail)
    return [(head, slot, count, b"\n".join(lines)) for (slot, count), lines in tails.items()]


def as_batch(language: str, rows: list[tuple[bytes, int, int, bytes]]) -> pa.RecordBatch:
    heads, slots, counts, tails = zip(*rows, strict=True)
    languages = pa.array([language]).take(pa.array(np.zeros(len(rows), np.int32)))
    columns = [languages, pa.array(heads, pa.binary()), pa.array(slots, pa.int32()), pa.array(counts, pa.int64()), pa.array(tails, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "head", "slot", "f", "tails"])


def in_table(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each code is set."""
    place = codes & np.uint64(BIT_TABLE - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(
    docs: DataFrame, length: int, frequent: np.ndarray | None = None, least: int = 1, common: frozenset[tuple[str, bytes]] = frozenset()
) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` (occurrences, at least ``least``) of the phrases of ``length`` words.

    Rows are stored. Most phrases are rare, so leaving those out here saves writing them and every later reading.
    Phrases that begin with a ``common`` word (language and word) are divided among several tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, LanguageCounter] = {}

        def spilled(language: str, keep: int) -> Iterator[pa.RecordBatch]:
            """Runs as batches; short runs that follow each other share one."""
            held: list[tuple[bytes, int, int, bytes]] = []
            size = 0
            for run in counters[language].spill(keep):
                held += packed(run, length, (language, run[0][0].partition(b" ")[0]) in common)
                size += len(run)
                if size >= BATCH_PHRASES:
                    yield as_batch(language, held)
                    held, size = [], 0
            if held:
                yield as_batch(language, held)

        rows = (row for batch in batches for part in slices(batch) for row in part.to_pylist())
        for block in text_blocks(rows, chars=BLOCK_CHARS):
            texts: dict[str, list[bytes]] = {}
            for row in block:
                texts.setdefault(row["lang"], []).append(row["text"])
            for language, group in texts.items():
                counter = counters.setdefault(language, LanguageCounter(language, length, frequent))
                counter.add(group)
                if len(counter.ids) > KEPT_WORDS:
                    yield from spilled(language, 0)
            while sum(c.trie.size for c in counters.values()) > TRIE_PHRASES:
                largest = max(counters, key=lambda name: counters[name].trie.size)
                yield from spilled(largest, counters[largest].trie.size // 2)
        for language in counters:
            yield from spilled(language, 0)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    runs = staged(texts.mapInArrow(count, "lang string, head binary, slot int, f long, tails binary"), "phrase-runs")
    dealt = runs.withColumns({name: F.col(name).cast("string") for name in ("head", "tails")}).repartition("lang", "head", "slot")
    if length == 1:
        merged, phrase = dealt.groupBy("lang", "head", "slot"), F.col("head")
    else:
        single = dealt.select("lang", "head", "slot", "f", F.explode(F.split("tails", "\n")).alias("tail"))
        merged, phrase = single.groupBy("lang", "head", "slot", "tail"), F.concat_ws(" ", "head", "tail")
    counted = merged.agg(F.sum("f").alias("f")).filter(F.col("f") >= least)
    return staged(counted.select("lang", phrase.alias("phrase"), "f"), "phrases")


def common_words(words: DataFrame) -> frozenset[tuple[str, bytes]]:
    """Language and word of those that make up more than a ``COMMON_SHARE``-th of all words, so fewer than that many."""
    total = words.agg(F.sum("f")).first()[0]
    return frozenset((row["lang"], row["phrase"].encode()) for row in words.filter(F.col("f") * COMMON_SHARE > F.lit(total)).collect())


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A table with the bit of every phrase set; its size does not depend on their number.

    All phrases must have the same number of words.
    """

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for block in batched(rows, 4096):
            salts = [xxhash.xxh3_64_intdigest(row["lang"].encode()) for row in block]
            places = zip(*[row["phrase"].encode().split(b" ") for row in block], strict=True)
            codes = [np.array(list(map(xxhash.xxh3_64_intdigest, words, salts)), np.uint64) for words in places]
            yield from ({"place": place} for place in (joined_codes(codes) & np.uint64(BIT_TABLE - 1)).tolist())

    places = map_rows(phrases.select("lang", "phrase"), make, "place long", batch_rows=1 << 15)
    # Bit n of a bucket is bit n % 8 of its byte n / 8; numbering starts at 1.
    place = F.col("place") + 1
    buckets = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(BIT_TABLE // 8, np.uint8)
    for row in buckets.toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        table[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def scored(phrases: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of ``length`` words with the counts ``l`` and ``r`` of the parts at their weakest cut, and the ``score``."""
    found = phrases[length].withColumnRenamed("f", "a")
    cuts = []
    for k in range(1, length):
        first = F.substring_index("phrase", " ", k)
        rest = F.substring_index("phrase", " ", k - length)
        left = phrases[k].select("lang", F.col("phrase").alias("first"), F.col("f").alias(f"l{k}"))
        right = phrases[length - k].select("lang", F.col("phrase").alias("rest"), F.col("f").alias(f"r{k}"))
        found = found.withColumn("first", first).join(left, ["lang", "first"]).drop("first")
        found = found.withColumn("rest", rest).join(right, ["lang", "rest"]).drop("rest")
        # Decimals of 16 digits hold any count; their products stay exact up to 38 digits.
        score = F.expr(f"1000000BD * CAST(a AS DECIMAL(16)) * CAST(a AS DECIMAL(15)) div (CAST(l{k} AS DECIMAL(16)) * CAST(r{k} AS DECIMAL(16)))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    weakest = cuts[0] if len(cuts) == 1 else F.least(*cuts)
    return found.withColumn("cut", weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def absorbed(phrases: dict[int, DataFrame], length: int) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``, the highest count of a longer phrase that holds it."""
    inside = []
    for longer in range(length + 1, max(phrases) + 1):
        words = F.split("phrase", " ")
        parts = F.array(*[F.concat_ws(" ", F.slice(words, k + 1, length)) for k in range(longer - length + 1)])
        inside.append(phrases[longer].select("lang", F.explode(parts).alias("phrase"), "f"))
    rows = inside[0]
    for more in inside[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language, by score.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    phrases don't cross pieces. ``a`` counts a phrase (at least ``least``), ``l`` and ``r``
    the parts at its weakest cut, ``n`` all words of the language, and ``score`` is
    a*a / (l*r) in millionths. A phrase is left out if a longer one that holds it
    occurs at least half as often. A null language is ``und``; null and empty texts hold no
    phrase; repeated rows count each time. No table or no frequent phrase gives no rows.
    """
    words = count_phrases(docs, 1)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = {1: words.filter(F.col("f") >= least)}
    common = common_words(phrases[1])
    for length in range(2, longest + 1):
        phrases[length] = count_phrases(docs, length, bit_table(phrases[length - 1]), least, common)
    kept = scored(phrases, longest)
    for length in range(2, longest):
        found = scored(phrases, length).join(absorbed(phrases, length), ["lang", "phrase"], "left")
        kept = kept.unionByName(found.filter(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"), F.lit(True))).drop("longer"))
    # First the best of each group of phrases, then the best of those few.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS))
    few = kept.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents."""
    configure(spark)
    return mine_phrases(read_table(spark, tables_dir, "documents"))
