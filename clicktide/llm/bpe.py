"""Byte-pair encoding and decoding of whole documents.

Documents repeat words, and words repeat beginnings. So each task encodes every
distinct word once, and within the distinct words every distinct prefix once:
the sorted words are a trie in depth-first order, and the encoder keeps one
state per character of the current path. The state of a prefix is the last
token of its encoding. That is enough, because the tokens before it are the
encoding of a shorter prefix, whose state lies higher on the same path.

A token may follow another if byte-pair merging would never have joined pieces
across their border; exactly one token ending at a position passes this test.

Jobs that need nothing but ids take them from ``TokenIds``, which leaves the merging
of each distinct word to the tokenizers library.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
import unicodedata
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from clicktide.llm.common import map_rows, read_table, text_blocks

WORD_END = "</w>"
NEVER = 1 << 40
# Information separators: Python's split() takes them for white space, Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
CACHED_WORDS = 1_000_000
# Below this character (Latin letters with accents), case and classes are the same in every
# Unicode version; words beyond it are normalised and split by the tokenizers library.
COMMON_LETTERS = "\u0250"
# Printable characters that are their own normal form and whose small letters are in this range too.
COMMON_TEXT = re.compile("[!-~\xa1-\xac\xae-\u012f\u0131-\u017f]+")
# What they have of two classes that the standard library's patterns lack, after lower-casing.
COMMON_CLASSES = {r"\p{L}": "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe"}


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause the search for reference cycles while many small objects without any are made."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def split_chunks(text: str) -> list[str]:
    """The parts of a text between white space, as Unicode defines it."""
    return SPACE.split(text) if any(s in text for s in SEPARATORS) else text.split()


class WordSplitter:
    """Splits text into words as one vocabulary file of the lower-casing word kind asks for."""

    def __init__(self, path: str):
        self.reader = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
            raise ValueError(f"{path} is not a word-level BPE vocabulary")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.piece_pattern = regex.compile(pattern)
        for name, characters in COMMON_CLASSES.items():
            pattern = pattern.replace(name, characters)
        self.common_pieces = re.compile(pattern).findall
        self.bytes_of = {token: token.to_bytes(4, "little") for token in [*model["vocab"].values(), *self.special.values()]}
        self.byte_table = "".join(byte_characters())
        self._prepare(model)

    def _prepare(self, model: dict) -> None:
        """For subclasses that need the vocabulary and its merges."""

    def split(self, chunk: str) -> list[str | int]:
        """The words (in byte characters) and special ids of text without white space."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        if COMMON_TEXT.fullmatch(chunk) and "<|" not in chunk:
            words = self.common_pieces(chunk.lower())
            return words if chunk.isascii() else self._in_bytes(words)
        found: list[str | int] = []
        for part in self.special_pattern.split(chunk):
            if part in self.special:
                found.append(self.special[part])
            elif part and max(part) >= COMMON_LETTERS:
                found.extend(w for w, _ in self.reader.pre_tokenizer.pre_tokenize_str(self.reader.normalizer.normalize_str(part)))
            else:
                found.extend(self._in_bytes(self.piece_pattern.findall(unicodedata.normalize("NFC", part).lower())))
        return found

    def _in_bytes(self, words: list[str]) -> list[str]:
        """Words with the printable character of each of their bytes."""
        return [charmap_decode(word.encode(), "strict", self.byte_table)[0] for word in words]


class WordIds(dict):
    """Ids of words (in byte characters) and of special ids, as bytes; the tokenizers library
    merges a word when it is first asked for."""

    def __init__(self, splitter: WordSplitter):
        super().__init__()
        self.merge, self.bytes_of = splitter.reader.model.tokenize, splitter.bytes_of

    def __missing__(self, word: str | int) -> bytes:
        bytes_of = self.bytes_of
        ids = self[word] = bytes_of[word] if isinstance(word, int) else b"".join([bytes_of[token.id] for token in self.merge(word)])
        return ids


class TokenIds(dict):
    """Ids of text without white space, as bytes, each put together when it is first asked for."""

    def __init__(self, path: str):
        super().__init__()
        splitter = WordSplitter(path)
        self.split, self.words = splitter.split, WordIds(splitter)

    def __missing__(self, chunk: str) -> bytes:
        words = self.words
        ids = self[chunk] = b"".join([words[word] for word in self.split(chunk)])
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as bytes (little-endian unsigned 32-bit)."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.words.clear()
        return b"".join(map(self.__getitem__, split_chunks(text)))


class WordEncoder(WordSplitter):
    """Encoder and decoder for one vocabulary file of the lower-casing word kind.

    ``encode_batch`` returns ids as bytes (little-endian unsigned 32-bit), ``decode``
    turns such bytes into the token strings joined by single spaces, which is
    what a vocabulary file without a decoder section asks for.
    """

    def _prepare(self, model: dict) -> None:
        vocab = model["vocab"]
        self.pieces = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, token in [*vocab.items(), *self.special.items()]:
            self.pieces[token] = text

        self.rank: dict[tuple[int, int], int] = {}
        born: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            born[vocab[left + right]] = (rank, *pair)
        # Edges of a token: the parts at its border, each with the rank of the merge that ends it.
        self.right_edge = {t: self._edge(t, born, 2) for t in vocab.values()}
        self.left_edge = {t: self._edge(t, born, 1) for t in vocab.values()}

        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for text, token in vocab.items():
            if token in born and not self._apart(born[token][1], born[token][2], born[token][0]):
                continue  # merging never arrives at this token from its own text
            if text.endswith(WORD_END):
                self.final[text[: -len(WORD_END)]] = token
            else:
                self.inner[text] = token
        self.beginnings = {text[:n] for text in (*self.inner, *self.final) for n in range(len(text) + 1)}
        self.states: dict[str, dict] = {"": {"": ""}}
        self.follows: dict[int, bool] = {}
        # Ids of text between white space, and of the words it consists of.
        self.cache: dict[str, bytes] = {}
        self.words: dict[str | int, bytes] = {}

    @staticmethod
    def _edge(token: int, born: dict, side: int) -> list[tuple[int, int]]:
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            if token not in born:
                return edge
            until, token = born[token][0], born[token][side]

    def _apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge ranked under ``before`` joins parts of two neighbouring tokens.

        Of equal merges the leftmost is done first, hence the uneven comparisons.
        """
        for a, a_until in self.right_edge[left]:
            for b, b_until in self.left_edge[right]:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and rank < before:
                    return False
        return True

    def _step(self, state: dict, char: str) -> tuple[dict, tuple, tuple]:
        """After ``char`` in ``state``: the next state, which knows its own text under the
        empty key, and the tokens that end here inside a word and at its end, longest first."""
        text = state[""] + char
        tails = [text[i:] for i in range(len(text))]
        name = next((t for t in tails if t in self.beginnings), "")
        inner = tuple((len(t), self.inner[t]) for t in tails if t in self.inner)
        final = tuple((len(t), self.final[t]) for t in tails if t in self.final)
        found = state[char] = (self.states.setdefault(name, {"": name}), inner, final)
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, given in byte characters, by one walk over their trie.

        Entry n of the three lists belongs to the current word's first n
        characters: their last token, where it starts, and the matcher's state.
        """
        follows, bytes_of, step = self.follows, self.bytes_of, self._step
        out, before = {}, ""
        last, begins, states = [-1], [0], [self.states[""]]
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(before), size - 1)
            if before[:most] == word[:most]:
                shared = most
            else:
                while before[shared] == word[shared]:
                    shared += 1
            del last[shared + 1 :], begins[shared + 1 :], states[shared + 1 :]
            state, end = states[shared], shared
            for char in word[shared : size - 1]:
                end += 1
                state, tokens, _ = state.get(char) or step(state, char)
                for length, token in tokens:
                    start = end - length
                    if not start:
                        break
                    pair = last[start] << 20 | token
                    good = follows.get(pair)
                    if good is None:
                        good = follows[pair] = self._apart(last[start], token)
                    if good:
                        break
                else:
                    raise ValueError("the vocabulary lacks a base token")
                last.append(token)
                begins.append(start)
                states.append(state)
            char = word[size - 1]
            for length, token in (state.get(char) or step(state, char))[2]:
                start = size - length
                if not start or self._follows(last[start], token):
                    break
            else:
                raise ValueError("the vocabulary lacks a base token")
            if start:
                ids = [bytes_of[token]]
                while start:
                    ids.append(bytes_of[last[start]])
                    start = begins[start]
                ids.reverse()
                out[word] = b"".join(ids)
            else:
                out[word] = bytes_of[token]
            before = word[: size - 1]
        return out

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``, remembered for each pair."""
        pair = left << 20 | right
        good = self.follows.get(pair)
        if good is None:
            good = self.follows[pair] = self._apart(left, right)
        return good

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text; new words of all texts are encoded together."""
        parts = list(map(split_chunks, texts))
        if len(self.cache) > CACHED_WORDS:
            self.cache, self.words = {}, {}
        with no_cycle_search():
            self._learn(set().union(*parts) - self.cache.keys())
        known = self.cache.__getitem__
        for part in parts:
            yield b"".join(map(known, part))

    def _learn(self, chunks: set[str]) -> None:
        """Put the ids of new pieces of text without white space into the cache."""
        new = {chunk: self.split(chunk) for chunk in chunks}
        self.words.update({token: self.bytes_of[token] for token in self.special.values()})
        self.words.update(self.encode_words(set().union(*new.values()) - self.words.keys()))
        ids = self.words.__getitem__
        self.cache.update({chunk: b"".join(map(ids, words)) for chunk, words in new.items()})

    def decode(self, ids: bytes) -> str:
        """The token strings of ids, joined by spaces; unknown ids raise an IndexError."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The ids of a vocabulary file, loaded once per Python process."""
    return TokenIds(path)


def encoded_rows(rows: Iterable[dict], path: str, column: str = "text") -> Iterator[tuple[dict, bytes]]:
    """Each row with the ids of its text; a null text counts as empty."""
    bpe = encoder(path)
    for block in text_blocks(rows, column):
        yield from zip(block, bpe.encode_batch([row[column] or "" for row in block]), strict=True)


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every document.

    Null and empty texts give empty ids; repeated rows give repeated results.
    Other columns of the input are ignored.
    """

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row, ids in encoded_rows(rows, vocabulary):
            yield {"doc_id": row["doc_id"], "ids": ids}

    source = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return map_rows(source, make, "doc_id long, ids binary", batch_rows=512)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` decoded from ``ids``; null ids give an empty text."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        bpe = encoder(vocabulary)
        for row in rows:
            yield {"doc_id": row["doc_id"], "text": bpe.decode(row["ids"] or b"")}

    return map_rows(encoded.select("doc_id", "ids"), make, "doc_id long, text string", batch_rows=512)


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of both results.

    Both steps run in one pass over the text, so neither ids nor decoded texts
    travel between tasks.
    """

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        bpe = encoder(vocabulary)
        for row, ids in encoded_rows(rows, vocabulary):
            yield {
                "doc_id": row["doc_id"],
                "n_tokens": len(ids) // 4,
                "ids_sha256": hashlib.sha256(ids).hexdigest(),
                "decoded_sha256": hashlib.sha256(bpe.decode(ids).encode()).hexdigest(),
            }

    source = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return map_rows(source, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts of all documents."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), default_vocabulary())
