"""Skew-aware joins that broadcast only tables known to be small."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shelfscope.cluster import checkpoint
from shelfscope.operators.skew import build_hot_key_condition, get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16
_VARIABLE_SIZE = ("string", "binary", "array", "map", "struct")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner and left outer/semi/anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    on = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(on), how).drop(
        *right_keys.values()
    )


class Lookup:
    """A checkpointed lookup table with one row per ``key``, for joining to larger tables.

    It is broadcast if its estimated size is within the threshold. Otherwise it uses a shuffle join
    and salts the other table's hot keys.
    """

    def __init__(self, df: DataFrame, key: str):
        self.rows = checkpoint(df)
        self.key = key
        self._keys = self.rows.select(key)
        self.count, key_bytes, row_bytes = self.rows.selectExpr(
            "count(*)",
            _estimated_size_expr(self._keys),
            _estimated_size_expr(self.rows),
        ).first()
        self.keys_are_small = key_bytes <= BROADCAST_BYTES
        self._rows_are_small = row_bytes <= BROADCAST_BYTES

    @cached_property
    def listed(self) -> list:
        """The keys, collected to the driver. Only safe when ``keys_are_small`` is true."""
        return [key for (key,) in self._keys.collect()]

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add this table's columns to ``df`` with an inner or left join."""
        return self._join(df, self.rows, self._rows_are_small, how)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this table (left semi join)."""
        return self._join(df, self._keys, self.keys_are_small, "left_semi").select(
            *df.columns
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in this table (left anti join)."""
        return self._join(df, self._keys, self.keys_are_small, "left_anti").select(
            *df.columns
        )

    def _join(
        self, df: DataFrame, side: DataFrame, can_broadcast: bool, how: str
    ) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(side), self.key, how)
        is_hot = build_hot_key_condition(df, [self.key])
        if is_hot is None:
            return df.join(side, self.key, how)
        num_salts = get_shuffle_partitions(df)
        row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        salted = df.withColumn("_salt", row_salt)
        joined = salted.join(
            side.withColumn("_salt", all_salts), [self.key, "_salt"], how
        )
        return joined.drop("_salt")


def _estimated_size_expr(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the size of ``df`` in a hash table, in bytes."""
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_SIZE)
    ]
    return f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *length_exprs])}), 0)"
