"""NumPy and Arrow helpers shared by the corpus operators' tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``lengths``, excluding the last, sum to less than ``size``."""
    starts = np.flatnonzero(run_start_mask((np.cumsum(lengths) - lengths) // size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(lengths)])
    )


def chunk_values(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split strings or lists into chunks of about ``size`` bytes or elements to bound memory."""
    length_fn = pc.list_value_length if values.type.num_fields else pc.binary_length
    return (
        values[chunk]
        for chunk in chunk_slices(length_fn(values).fill_null(0).to_numpy() + 1, size)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given group ``sizes``."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(*(rows[key].to_numpy() for key in keys)))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = [rows[start:] for start in starts[-1:]]
    yield from ((rows, np.array([0, len(rows)])) for rows in pending)
