"""Hot key detection, so that operators can handle skewed keys separately."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

# Groups below this row count are never worth skew handling, however small the table is.
MIN_HOT_ROWS = 5000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if no key is hot.

    A key is hot if it has more rows than the average shuffle partition. There are therefore fewer
    hot keys than partitions, regardless of table size, so one row per hot key is safe to collect
    or broadcast. Detection triggers a scan of ``df``.
    """
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_counts = df.groupBy(F.expr(hash_expr).alias("digest")).agg(
        count("*").alias("n")
    )
    avg_partition_rows = key_counts.agg(
        F.sum("n") / get_shuffle_partitions(df)
    ).scalar()
    hot_keys = key_counts.filter(
        (col("n") > avg_partition_rows) & (col("n") >= MIN_HOT_ROWS)
    )
    hot_hashes = [f"{row.digest}L" for row in hot_keys.collect()]
    return F.expr(f"{hash_expr} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def with_group_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group ``aggregates`` to each row. The grouping ``key`` must be non-null.

    Non-skewed groups use a window. Hot groups are aggregated in parallel and their totals are
    broadcast back, which avoids shuffling their rows.
    """
    window = Window.partitionBy(key)
    windowed = {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    is_hot = build_hot_key_condition(df, [key])
    if is_hot is None:
        return df.withColumns(windowed)
    hot_df = df.filter(is_hot)
    totals = hot_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        df.filter(~is_hot)
        .withColumns(windowed)
        .unionByName(hot_df.join(broadcast(totals), key))
    )
