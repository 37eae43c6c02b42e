"""MinHash LSH banding and exact intersection sizes for word n-gram sets."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from shelfscope.llm.arrays import splitmix64, run_start_mask
from shelfscope.llm.words import hash_ngrams, hash_words

MAX_HASHES = 256

_NGRAMS_PER_BATCH = 2048


class Banding(NamedTuple):
    """An LSH scheme of ``bands`` x ``rows`` MinHashes. Sets matching in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard ``similarity`` are candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one hash per set and band. All ``sets`` must be non-empty."""
        elements = np.concatenate(sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        seeds = splitmix64(np.arange(1, math.prod(self) + 1, dtype=np.uint64)).reshape(
            self
        )
        hashes = np.empty((len(sets), self.bands), np.uint64)
        for band, band_seeds in enumerate(seeds):
            digest = np.full(len(sets), band_seeds[0])
            for seed in band_seeds.tolist():
                permuted = elements ^ np.uint32(seed >> 32)
                permuted *= np.uint32(seed & 0xFFFFFFFF | 1)
                digest = splitmix64(digest + np.minimum.reduceat(permuted, starts))
            hashes[:, band] = digest
        return hashes.view(np.int64)


def ngram_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words yields a single hash of all its words. A text with no words
    yields a hash of the raw text.
    """
    words = hash_words(texts)
    sets = []
    for text, word_hashes, ngrams in zip(
        texts, words.by_text(len(texts)), hash_ngrams(words, n).by_text(len(texts))
    ):
        if not len(ngrams):
            fallback_hash = xxhash.xxh3_64_intdigest(
                word_hashes.tobytes() or text.encode()
            )
            ngrams = np.array([fallback_hash], np.uint64)
        ngrams.sort()
        sets.append(ngrams[run_start_mask(ngrams)])
    return sets


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Compute pairwise intersection sizes between the ``left`` and ``right`` sets.

    Multiplies incidence matrices restricted to elements that occur more than once. If ``right`` is
    omitted, ``left`` is compared with itself and the diagonal should be ignored.
    """
    sets = [*left, *(right or ())]
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])[order]
    starts = np.flatnonzero(run_start_mask(elements[order]))
    min_ids = np.minimum.reduceat(set_ids, starts)
    max_ids = np.maximum.reduceat(set_ids, starts)
    is_shared = (
        (min_ids < len(left)) & (max_ids >= len(left)) if right else min_ids < max_ids
    )
    occurrences = np.diff(starts, append=len(elements))
    set_ids = set_ids[np.repeat(is_shared, occurrences)]
    columns = np.repeat(np.arange(is_shared.sum()), occurrences[is_shared])

    counts = np.zeros((len(left), len(right or left)), np.int64)
    for offset in range(0, is_shared.sum(), _NGRAMS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [offset, offset + _NGRAMS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - offset + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - offset] = 1
        counts += (incidence[: len(left)] @ incidence[-counts.shape[1] :].T).astype(
            np.int64
        )
    return counts
