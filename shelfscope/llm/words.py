"""Vectorised hashing of words and word n-grams for a batch of texts.

A word is a lowercased run of letters and digits. No Python object is created per word: each hash
is computed from the difference of two prefix sums over the code points of the whole batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfscope.llm.arrays import splitmix64

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class Hashes(NamedTuple):
    """64-bit hash ``values`` in order of occurrence, with their text indices in ``owners``."""

    values: np.ndarray
    owners: np.ndarray

    def by_text(self, num_texts: int) -> list[np.ndarray]:
        return np.split(
            self.values, np.searchsorted(self.owners, np.arange(1, num_texts + 1))
        )[:-1]


def hash_words(texts: Sequence[str]) -> Hashes:
    """Hash each word in ``texts``."""
    lowered = [text.lower() for text in texts]
    code_points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32)
    in_word = np.char.isalnum(code_points.view("<U1"))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    before_first = boundaries[0::2]
    last = boundaries[1::2]
    prefix_sums = np.cumsum(code_points * _powers(_BASE, len(code_points)))
    hashes = (prefix_sums[last] - prefix_sums[before_first]) * _powers(
        _INVERSE_BASE, len(code_points)
    )[before_first]
    text_ends = np.cumsum([len(text) + 1 for text in lowered], dtype=np.int64)
    word_counts = np.diff(np.searchsorted(last, text_ends), prepend=0)
    return Hashes(splitmix64(hashes), np.repeat(np.arange(len(texts)), word_counts))


def hash_ngrams(words: Hashes, n: int) -> Hashes:
    """Hash each word n-gram that does not cross a text boundary."""
    count = max(len(words.values) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        hashes = hashes * np.uint64(_BASE) + words.values[offset : offset + count]
    in_same_text = words.owners[:count] == words.owners[n - 1 : n - 1 + count]
    return Hashes(splitmix64(hashes[in_same_text]), words.owners[:count][in_same_text])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
