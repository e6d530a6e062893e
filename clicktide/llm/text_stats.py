"""Word hashes and counts that several text operators use."""

from __future__ import annotations

import re

import numpy as np
import xxhash

CACHED_WORDS = 500_000
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WORD_LINE = re.compile(r"[^\x20\x09-\x0D]")


class WordHashes(dict):
    """64-bit hashes of words, kept until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of a 64-bit hash."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_codes(text: str, hashes: WordHashes) -> np.ndarray:
    """A 64-bit hash for each word; words end at ASCII white space."""
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def repeated_words(codes: np.ndarray, window: int = 5) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    if len(codes) <= window:
        return 0
    sums = np.zeros(len(codes) - window + 1, np.uint64)
    for k in range(window):
        sums = mixed(sums * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(sums)])
    ordered = np.sort(sums)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.flatnonzero(np.isin(sums, twice))
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if WORD_LINE.search(line)]
    return len(lines) - len(set(lines))


def word_characters(text: str) -> int:
    """Characters outside ASCII white space."""
    return len(text) - sum(map(text.count, WHITE_SPACE))
