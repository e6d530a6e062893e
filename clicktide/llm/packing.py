"""Pack tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut at multiples of the capacity; full
pieces are sequences of their own. The other pieces are dealt at random to
groups of bounded size. Each group is packed best fit decreasing and compared
with a lower bound on its number of sequences from dual-feasible functions:

* a group that meets its bound cannot be packed better by itself, so only its
  emptiest sequence is opened again;
* a group with a gap gives up every sequence that has room left.

The pieces of opened sequences are exchanged between groups and packed again,
until one group holds all that is left or an exchange no longer leaves fewer.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.bpe import default_vocabulary, token_ids
from clicktide.llm.common import map_rows, read_table, staged

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 8192
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
FULL_SEQUENCES = 1 << 61


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs, by dual-feasible functions.

    For each a up to half the capacity, a length counts as the whole capacity
    above capacity - a, as nothing below a, and as itself in between. These
    values fit into a sequence whenever the lengths do, so their sum over the
    capacity is a bound; the best a is taken.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    items = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    a = np.arange(capacity // 2 + 1)
    whole = items[-1] - items[capacity - a + 1]
    middle = tokens[capacity - a + 1] - tokens[a]
    return int(-(-(whole * capacity + middle).max() // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in the bin of each length; the longest goes first,
    each to the bin with the least room that still holds it."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        free, number = room.pop(at) if at < len(room) else (capacity, used)
        used += number == used
        bins[item], offsets[item] = number, capacity - free
        if free > length:
            insort(room, (free - length, number))
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: ids of the text, then the end-of-document id,
    cut at multiples of ``capacity``. A null text counts as empty."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        encode, end = token_ids(vocabulary).encode, END_OF_DOCUMENT.to_bytes(4, "little")
        for row in rows:
            ids = encode(row["text"] or "") + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                yield {"doc_id": row["doc_id"], "piece": piece, "start": start // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, PIECE_COLUMNS)


def group_packer(capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """The function that packs one group and marks the pieces it gives up for exchange."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        if last:
            opened = np.zeros(len(filled), bool)
        elif len(filled) == lower_bound(lengths, capacity):
            opened = np.arange(len(filled)) == filled.argmin()
        else:
            opened = filled < capacity
        group = table["pack_group"][0].as_py()
        return (
            table.drop_columns(["pack_group"])
            .append_column("sequence_id", pa.array((turn << 52) + (group << 24) + bins, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
            .append_column("opened", pa.array(opened[bins]))
        )

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece (``length`` of 1 to ``capacity``) a ``sequence_id`` and an ``offset``.

    Offsets in a sequence are gapless from 0. Repeated rows are packed as often
    as they occur; an empty table gives an empty result. ``pieces`` is read
    several times and should be a stored table.
    """
    full = F.col("length") == capacity
    done = [
        pieces.filter(full)
        .withColumn("sequence_id", F.lit(FULL_SEQUENCES) + F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    ]
    rest = pieces.filter(~full)
    columns = pieces.columns
    turn, before, last = 0, None, False
    while not last and (left := rest.count()):
        groups = -(-left // group_pieces)
        last = groups == 1 or (before is not None and left >= before)
        schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint,opened:boolean"
        # By place in the stored table, as many pieces may share one id or have none.
        key = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups))
        packed = staged(rest.withColumn("pack_group", key).groupBy("pack_group").applyInArrow(group_packer(capacity, turn, last), schema), "packed")
        done.append(packed.filter(~F.col("opened")).drop("opened"))
        rest = packed.filter("opened").select(*columns)
        turn, before = turn + 1, left
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece."""
    return pack_pieces(staged(cut_documents(docs, vocabulary, capacity), "pieces"), capacity)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
