"""Write token sequences to disk in the shuffled order in which training reads them.

Every sequence gets a place in the global order from a keyed permutation: a
Feistel network over the next even number of bits, applied again (cycle
walking) while its result lies beyond the last sequence. So the order needs no
sort key, no shuffle buffer and no stored index, and any task can compute it.

Shards hold a fixed number of sequences of a fixed length in 16-bit ids. The
byte position of a slot is plain arithmetic, which makes reading sequential and
lets a stopped training run resume at any slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.bpe import default_vocabulary, token_ids
from clicktide.llm.common import map_rows, read_table, staged
from clicktide.llm.files import new_file, open_storage
from clicktide.session import fresh_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 1024
END_OF_DOCUMENT = 1
ROUNDS = 6
KEY = 20_240_229


def permuted(places: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """Where a keyed permutation of 0..count-1 sends each of the ``places``."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    out = places.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def cut_stream(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Each partition's token stream in sequences of ``length``: ``part``, ``number``, ``tokens``, ``doc_ids``.

    Documents follow each other with an end-of-document id after each; the last
    sequence of a partition is filled up with that id. Tokens are stored
    compressed, because they travel to their shards.
    """

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        doc_ids: list[int] = []
        encode = token_ids(vocabulary).encode
        for row in rows:
            tokens = np.append(np.frombuffer(encode(row["text"] or ""), "<u4"), END_OF_DOCUMENT).astype("<u2")
            at = 0
            while at < len(tokens):
                taken = tokens[at : at + length - size]
                held.append(taken)
                doc_ids.append(row["doc_id"])
                at, size = at + len(taken), size + len(taken)
                if size == length:
                    yield {"part": part, "number": number, "tokens": zlib.compress(b"".join(held), 1), "doc_ids": doc_ids}
                    number, held, size, doc_ids = number + 1, [], 0, []
        if size:
            filled = np.concatenate([*held, np.full(length - size, END_OF_DOCUMENT, "<u2")])
            yield {"part": part, "number": number, "tokens": zlib.compress(filled.tobytes(), 1), "doc_ids": doc_ids}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "part int, number long, tokens binary, doc_ids array<long>", 256)


def with_slots(sequences: DataFrame, key: int) -> DataFrame:
    """Number the stored sequences from 0 and add the ``slot`` that the permutation gives each."""
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n"))
    # One row per input partition; their running sum is where each partition's numbers begin.
    begins = staged(sizes.withColumn("begin", F.sum("n").over(Window.orderBy("part")) - F.col("n")), "begins")
    count = begins.agg(F.sum("n")).first()[0] or 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permuted(np.asarray(batch["place"]), count, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch["tokens"], batch["doc_ids"]], ["slot", "tokens", "doc_ids"])

    numbered = sequences.join(begins, "part").select((F.col("begin") + F.col("number")).alias("place"), "tokens", "doc_ids")
    return numbered.mapInArrow(place, "slot long, tokens binary, doc_ids array<long>")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def shard_writer(folder: str, stride: int) -> Callable[[pa.Table], pa.Table]:
    """The function that writes one shard in slot order and lists its sequences."""

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        sums, shard = [], table["shard"][0].as_py()
        with new_file(shard_path(folder, shard)) as out:
            for tokens in table["tokens"]:
                data = zlib.decompress(tokens.as_py())
                out.write(data)
                sums.append(zlib.crc32(data))
        offsets = np.arange(table.num_rows, dtype=np.int64) * stride
        return pa.table({"slot": table["slot"], "shard": table["shard"], "byte_offset": offsets, "tokens_crc32": pa.array(sums, pa.int64()), "doc_ids": table["doc_ids"]})

    return write


def write_training_order(
    docs: DataFrame, vocabulary: str, folder: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = KEY
) -> DataFrame:
    """Write all documents as shuffled shards into ``folder``; one row per sequence.

    Rows hold ``slot``, ``shard``, ``byte_offset``, ``tokens_crc32`` and the
    ``doc_ids`` in the sequence. Null and empty texts still give their
    end-of-document id; an empty table writes nothing. A vocabulary must have
    fewer than 65,536 ids.
    """
    sequences = staged(cut_stream(docs, vocabulary, length), "sequences")
    placed = with_slots(sequences, key).withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
    schema = "slot long, shard int, byte_offset long, tokens_crc32 long, doc_ids array<long>"
    return staged(placed.groupBy("shard").applyInArrow(shard_writer(folder, 2 * length), schema), "order")


def read_slots(folder: str, start: int, count: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Sequences from slot ``start`` on, read front to back; what a training process calls to resume."""
    slot, end = start, start + count
    while slot < end:
        storage, place = open_storage(shard_path(folder, slot // shard_sequences))
        with storage.open_input_file(place) as file:
            file.seek(slot % shard_sequences * 2 * length)
            for slot in range(slot, min(end, (slot // shard_sequences + 1) * shard_sequences)):
                data = file.read(2 * length)
                if not data:
                    return
                yield np.frombuffer(data, "<u2")
        slot += 1


def order_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token shards in training order."""
    return write_training_order(read_table(spark, tables_dir, "documents"), default_vocabulary(), fresh_dir(spark, "training-order"))
