"""Split texts into spans keyed by minimizer, so that identical windows get the same key.

A *window* is a fixed-length substring. Its *minimizer* is the smallest hash of the shorter
substrings, or *k-mers*, within it (Roberts et al., 2004). Identical windows have the same minimizer
regardless of position, and adjacent windows usually do too, so a *span* of many windows can be
processed as a unit.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfscope.llm.arrays import splitmix64, run_start_mask

SEED_BYTES = 24

# Also caps the number of windows per span, even in a text that repeats a single character.
WINDOWS_PER_BATCH = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinimizerSpans(NamedTuple):
    """Runs of consecutive windows that share a minimizer (``anchor``).

    ``recurs`` is true if the minimizer's k-mer occurs more than once in the span.
    """

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    recurs: np.ndarray


def split_minimizer_spans(
    data: np.ndarray, text_offsets: np.ndarray, length: int
) -> MinimizerSpans:
    """Split texts into spans that cover each ``length``-byte window exactly once.

    ``text_offsets`` delimits the texts in ``data``. At least one text must contain a full window.
    """
    chunk_starts = range(0, len(data) - length + 1, WINDOWS_PER_BATCH)
    chunk_spans = [
        _split_chunk(data, text_offsets, length, start) for start in chunk_starts
    ]
    return MinimizerSpans(*map(np.concatenate, zip(*chunk_spans)))


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``length``-byte substring of ``data``."""
    step = next(size for size in (8, 4, 2, 1) if size <= length)
    words = np.ndarray(len(data) - step + 1, f"<u{step}", data, strides=1).astype(
        np.uint64
    )
    hashes = np.full(len(data) - length + 1, _HASH_MULTIPLIER)
    for offset in [*range(0, length - step, step), length - step]:
        hashes += words[offset : offset + len(hashes)]
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    return hashes


def _split_chunk(
    data: np.ndarray, text_offsets: np.ndarray, length: int, chunk_start: int
) -> MinimizerSpans:
    kmer_length = min(SEED_BYTES, length)
    kmers_per_window = length - kmer_length + 1
    kmer_hashes = rolling_hashes(
        data[chunk_start : chunk_start + WINDOWS_PER_BATCH + length - 1], kmer_length
    )
    minimizers = _sliding_minimum(kmer_hashes, kmers_per_window)

    # Isolate windows that cross a text boundary in their own spans, which are dropped below.
    local_offsets = (
        text_offsets[
            slice(
                *np.searchsorted(
                    text_offsets, [chunk_start, chunk_start + len(minimizers) + length]
                )
            )
        ]
        - chunk_start
    )
    split_points = np.concatenate([local_offsets, local_offsets - length + 1])
    is_start = run_start_mask(minimizers)
    is_start[split_points[(split_points >= 0) & (split_points < len(minimizers))]] = (
        True
    )
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(minimizers)) - 1

    # A minimizer that occurs only once in a span lies in both its first and last windows.
    span_minimizers = minimizers[starts]
    window_hashes = sliding_window_view(kmer_hashes, kmers_per_window)
    first_match = starts + (window_hashes[starts] == span_minimizers[:, None]).argmax(
        axis=1
    )
    offset_from_end = (window_hashes[ends] == span_minimizers[:, None])[:, ::-1].argmax(
        axis=1
    )
    is_repeated = first_match != ends + kmers_per_window - 1 - offset_from_end

    text_indices = np.searchsorted(text_offsets, chunk_start + starts, side="right") - 1
    is_within_text = chunk_start + starts + length <= text_offsets[text_indices + 1]
    columns = (
        splitmix64(span_minimizers),
        text_indices,
        chunk_start + starts - text_offsets[text_indices],
        ends - starts + 1,
        is_repeated,
    )
    return MinimizerSpans(*(column[is_within_text] for column in columns))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
