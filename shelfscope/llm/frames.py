"""DataFrame helpers shared by the corpus operators."""

import gc
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm.arrays import chunk_values
from shelfscope.operators import joins

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 96

# Text chunks of this size can be processed within the CPU cache.
CHUNK_BYTES = 256 * 1024

# A 32 MB Bloom filter, with a false positive rate below 1% at 20 million keys.
_BLOOM_FILTER_ROWS = 1 << 19
_BLOOM_FILTER_COLUMNS = 8


def fits_broadcast(n_rows: int, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether ``n_rows`` rows of at most ``row_bytes`` fit within the broadcast threshold."""
    return n_rows * row_bytes <= joins.BROADCAST_BYTES


def broadcast_if_small(
    df: DataFrame, max_rows: int, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``max_rows`` rows fit within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(max_rows, row_bytes) else df


def prepare_join_side(df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> DataFrame:
    """Checkpoint and count ``df``, and broadcast it if small to avoid shuffling the other side.

    Otherwise both sides use a plain shuffle, which lets Spark split skewed join keys.
    """
    checkpointed_df = checkpoint(df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count(), row_bytes)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives.

    ``df`` is not shuffled. The keys in ``keys_df`` are aggregated into a Bloom filter stored as a
    fixed-size table: each key hashes to one row and sets one bit in each of its columns.
    """
    bucket = pmod(F.hash(key), lit(_BLOOM_FILTER_ROWS))
    bit_masks = {
        f"_bits_{n}": expr(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * n}) & 63))"
        )
        for n in range(_BLOOM_FILTER_COLUMNS)
    }
    agg_exprs = (bit_or(mask).alias(name) for name, mask in bit_masks.items())
    bloom_df = keys_df.groupBy(bucket.alias("_row")).agg(*agg_exprs)
    bit_checks = (col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items())
    return df.join(
        broadcast(bloom_df), [bucket == col("_row"), *bit_checks], "left_semi"
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first row per key, ordered by ``order_col``.

    Only the keys are shuffled to detect duplicates, so a table without any avoids a full shuffle.
    """
    keyed_df = df.filter(col(key).isNotNull())
    duplicate_keys = prepare_join_side(
        keyed_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return keyed_df
    rank = row_number().over(Window.partitionBy(key).orderBy(asc_nulls_last(order_col)))
    ranked_df = keyed_df.join(duplicate_keys, key, "left_semi").select(
        struct("*").alias("row"), rank.alias("place")
    )
    deduped_df = ranked_df.filter("place = 1").select("row.*")
    return (
        keyed_df.limit(0)
        .unionByName(keyed_df.join(duplicate_keys, key, "left_anti"))
        .unionByName(deduped_df)
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Encode a large list or record as a single literal of type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def map_batches(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string or array column in chunks of about ``size`` bytes or elements.

    ``func`` must return values of type ``return_type``. Each task gets its own copy, so a bound
    method can safely cache state on its instance.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused and would otherwise retain caches and buffers from earlier tasks.
        gc.collect()
        pa.system_memory_pool().release_unused()
        for chunk in (
            values for batch in batches for values in chunk_values(batch, size)
        ):
            yield func(chunk)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)
