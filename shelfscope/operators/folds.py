"""Aggregations that count rows and collect each group's counts into a single row.

The collect functions expect pre-aggregated input, such as the output of ``group_count``. Each
group's result then has one entry per label, regardless of the number of source rows.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    desc,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
)

from shelfscope.functions.columns import ColumnOrName, with_hash_prefix, nulls_last_key
from shelfscope.functions.json_text import to_json
from shelfscope.functions.pairs import (
    filter_delimiter_safe_pairs,
    pairs_to_delimited,
    sorted_pairs,
)
from shelfscope.operators.rows import explode_with_position


def group_count(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def most_frequent_values(
    df: DataFrame, column: str, k: int, weight: str | None = None
) -> list:
    """Collect the ``k`` most frequent values of ``column``, breaking ties by ascending value."""
    counts = df.groupBy(column).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )
    return [row[column] for row in counts.orderBy(desc("n"), column).take(k)]


def collect_pairs(df: DataFrame, key: str, label: str, count: str = "n") -> DataFrame:
    """Return one row per key with its ``pairs``, sorted by descending count, then by label."""
    return df.groupBy(key).agg(sorted_pairs(label, count).alias("pairs"))


def explode_pairs(df: DataFrame) -> DataFrame:
    """Explode the output of ``collect_pairs`` into one row per pair, with its position ``pos``."""
    other_cols = [name for name in df.columns if name != "pairs"]
    return explode_with_position(df, "pairs", "_pair").select(
        *other_cols, "pos", "_pair.*"
    )


def collect_delimited(
    df: DataFrame, key: str, label: str, count: str = "n"
) -> DataFrame:
    """Return one row per key with its pairs serialized as the delimited string ``entries``.

    Labels that contain the delimiter cannot be serialized and are counted in ``rejected``.
    """
    rejected_count = size("pairs") - size(filter_delimiter_safe_pairs("pairs", label))
    return collect_pairs(df, key, label, count).select(
        key,
        pairs_to_delimited("pairs", label, count).alias("entries"),
        rejected_count.cast("long").alias("rejected"),
    )


def collect_map(
    df: DataFrame, key: str, label: str, count: str = "n", out: str = "counts"
) -> DataFrame:
    """Return one row per key with a map from label to count."""
    entries = collect_list(struct(label, count))
    return df.groupBy(key).agg(map_from_entries(entries).alias(out))


def collect_json(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    order_by: Sequence[str],
    out: str = "payload",
) -> DataFrame:
    """Return one row per key with its distinct rows as a JSON array of objects.

    Objects are sorted by ``order_by`` and then by the remaining fields, ascending with nulls last.
    """
    sort_key = nulls_last_key(*dict.fromkeys([*order_by, *fields]))
    objects = transform(
        sort_array(collect_set(sort_key)),
        lambda row: struct(*(row[name].alias(name) for name in fields)),
    )
    return (
        df.groupBy(*with_hash_prefix([key]))
        .agg(to_json(objects).alias(out))
        .select(key, out)
    )


def grouped_map(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func(key, pdf)`` to each group; it may return any number of rows matching ``schema``.

    Each group is loaded into memory in full and in no guaranteed order, so aggregate first.
    """
    return df.groupBy(*keys).applyInPandas(func, schema)
