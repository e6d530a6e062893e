"""Encoding, packing and training order against the tokenizers library and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktide.llm import bpe, packing, training_order
from clicktide.session import fresh_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, ids string, length int"


def odd_texts():
    chance = random.Random(3)
    made = ["".join(chance.choice("abehinorst ,.'!éÜ") for _ in range(200)) for _ in range(200)]
    return [
        "", "  \n", "a", "I'M don't 12³ ½", "<|endoftext|>x<|startoftext|>", "ΣΑΣ İstanbul ﬁ é́ 한국어 日本", "\x1c!\x1d \x00 a\xa0b",
        "ab" * 3000, "🙂👍🏽", "".join(map(chr, range(32, 0x3000))), *made,
    ]


def test_ids_and_decoded_text_equal_the_library():
    reader, mine = Tokenizer.from_file(VOCABULARY), bpe.encoder(VOCABULARY)
    texts = odd_texts()
    for text, ids in zip(texts, mine.encode_batch(texts), strict=True):
        want = reader.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:40]
        assert mine.decode(ids) == reader.decode(want, skip_special_tokens=False)


def test_ids_without_decoder_equal_the_library_and_merge_each_word_once():
    reader, ids = Tokenizer.from_file(VOCABULARY), bpe.TokenIds(VOCABULARY)
    merge, merged = ids.words.merge, []
    ids.words.merge = lambda word: merged.append(word) or merge(word)
    texts = [*odd_texts(), "Ⱥb ĸ9½ x²'S <|x", "word, Word WORD! <|endoftext|>word"]
    for text in texts * 2:
        want = reader.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == want, text[:40]
    assert len(merged) == len(set(merged)) and merged.count("word") == 1


def test_null_repeated_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "two words", "x", 1), (2, "two words", "x", 1)], DOCS)
    rows = sorted(bpe.round_trip_digests(docs, VOCABULARY).collect())
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(1, 0), (2, 2), (2, 2)] and rows[1] == rows[2]
    assert bpe.round_trip_digests(docs.limit(0), VOCABULARY).count() == 0
    encoded = bpe.encode_documents(docs, VOCABULARY)
    assert {r.text for r in bpe.decode_documents(encoded, VOCABULARY).collect()} == {"", "two</w> words</w>"}


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_keeps_capacity_and_meets_bound_on_small_items(seed):
    lengths = np.random.default_rng(seed).integers(1, 40, 500)
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 100 and packing.lower_bound(lengths, 100) <= len(filled)
    assert len(filled) == -(-lengths.sum() // 100)
    for b in range(len(filled)):
        ends = sorted((o, o + n) for o, n in zip(offsets[bins == b], lengths[bins == b], strict=True))
        assert ends[0][0] == 0 and all(x[1] == y[0] for x, y in zip(ends, ends[1:]))


def test_bound_counts_items_that_cannot_share():
    assert packing.lower_bound(np.array([60, 60, 60, 30]), 100) == 3
    assert packing.lower_bound(np.array([], dtype=int), 100) == 0


def test_packed_corpus_is_gapless_over_several_groups(spark):
    chance = random.Random(1)
    rows = [(i, 0, 0, chance.randint(1, 64), 0) for i in range(3000)]
    pieces = spark.createDataFrame(rows, packing.PIECE_COLUMNS)
    packed = packing.pack_pieces(pieces, capacity=64, group_pieces=500).collect()
    assert sorted(r.doc_id for r in packed) == list(range(3000))
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * packing.lower_bound(np.array([r[3] for r in rows]), 64)


def test_small_groups_cost_few_sequences(spark):
    """Each group rounds up; exchange keeps that to a few sequences a group."""
    chance = random.Random(2)
    lengths = [chance.randint(20, 44) for _ in range(1500)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE_COLUMNS)
    packed = packing.pack_pieces(pieces, capacity=64, group_pieces=100).collect()
    alone, _ = packing.best_fit_decreasing(np.array(lengths), 64)
    assert len(packed) == 1500 and len({r.sequence_id for r in packed}) <= 1.05 * (alone.max() + 1)


def test_very_long_words_take_time_in_proportion():
    mine = bpe.encoder(VOCABULARY)
    word = "abcdefgh" * 50_000
    assert len(next(mine.encode_batch([word]))) > 4 * 50_000
    assert mine.decode(next(mine.encode_batch([word]))).replace("</w>", "").replace(" ", "") == word


def test_long_and_null_documents_are_cut(spark):
    docs = spark.createDataFrame([(1, "word " * 250, "x", 1), (2, None, "x", 1)], DOCS)
    cut = sorted(packing.cut_documents(docs, VOCABULARY, 100).collect())
    assert [(r.doc_id, r.piece, r.start, r.length) for r in cut] == [(1, 0, 0, 100), (1, 1, 100, 100), (1, 2, 200, 51), (2, 0, 0, 1)]
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000, 4097])
def test_permutation_hits_every_slot_once(count):
    assert sorted(training_order.permuted(np.arange(count), count)) == list(range(count))


def test_shards_read_back_from_any_slot(spark):
    docs = spark.createDataFrame([(i, f"text number {i} " * (i % 30), "x", 1) for i in range(200)] + [(900, None, "x", 1)], DOCS)
    folder = fresh_dir(spark, "order")
    order = sorted(training_order.write_training_order(docs, VOCABULARY, folder, length=32, shard_sequences=16).collect())
    read = list(training_order.read_slots(folder, 0, len(order), 32, 16))
    assert [r.slot for r in order] == list(range(len(order)))
    assert [zlib.crc32(s.tobytes()) for s in read] == [r.tokens_crc32 for r in order]
    assert [s.tobytes() for s in training_order.read_slots(folder, 20, 30, 32, 16)] == [s.tobytes() for s in read[20:50]]
    assert {d for r in order for d in r.doc_ids} == {*range(200), 900}


def test_shards_hold_the_ids_of_the_library(spark):
    reader = Tokenizer.from_file(VOCABULARY)
    texts = dict(enumerate(odd_texts()[:12]))
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], DOCS).coalesce(1)
    folder = fresh_dir(spark, "order")
    order = training_order.write_training_order(docs, VOCABULARY, folder, length=64, shard_sequences=8).collect()
    read = np.concatenate(list(training_order.read_slots(folder, 0, len(order), 64, 8))).tolist()
    want = [token for text in texts.values() for token in [*reader.encode(text, add_special_tokens=False).ids, 1]]
    want += [1] * (-len(want) % 64)
    assert sorted(read[i : i + 64] for i in range(0, len(read), 64)) == sorted(want[i : i + 64] for i in range(0, len(want), 64))
