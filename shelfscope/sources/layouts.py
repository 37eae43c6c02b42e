"""File layouts that control how keyed tables are partitioned on write and pruned on read."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod

from shelfscope.functions.columns import with_hash_prefix
from shelfscope.operators.joins import Lookup, join_null_safe
from shelfscope.operators.skew import get_shuffle_partitions
from shelfscope.sources.folders import Folder

# Maximum number of keys to inline in an IN filter, which Parquet checks against its statistics.
_MAX_IN_LIST_KEYS = 1000

_BUCKET_COLUMN = "bucket"
_BUCKET_NAME_PATTERN = re.compile(rf"{_BUCKET_COLUMN}=(\d+)-of-(\d+)")


@dataclass(frozen=True)
class Layout:
    """Base layout with no repartitioning, for tables that are small or always read in full."""

    partition_columns = ()

    def arrange(self, df: DataFrame, key: str, is_load: bool) -> DataFrame:
        """Prepare ``df`` for writing. ``is_load`` marks a full overwrite with new data."""
        return df

    def parts_for(
        self, root: Folder, commit_dirs: Sequence[str], keys: Lookup
    ) -> Sequence[str]:
        """Return the paths in ``commit_dirs`` that may contain ``keys``, relative to ``root``."""
        return commit_dirs

    def only_keys(self, df: DataFrame, keys: Lookup) -> DataFrame:
        return keys.keep(df)

    def without_keys(self, df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        return join_null_safe(df, keys, [key], "left_anti")


@dataclass(frozen=True)
class KeyRangeLayout(Layout):
    """Range-partition and sort files by key, so key filters can skip most files.

    The tiebreaker columns in ``ties`` let a key with many rows span multiple files.
    """

    ties: tuple[str, ...] = ()

    def arrange(self, df: DataFrame, key: str, is_load: bool) -> DataFrame:
        return df.repartitionByRange(key, *self.ties).sortWithinPartitions(
            key, *self.ties
        )

    def only_keys(self, df: DataFrame, keys: Lookup) -> DataFrame:
        if keys.keys_are_small and keys.count <= _MAX_IN_LIST_KEYS:
            return df.filter(col(keys.key).isin(keys.listed))
        return keys.keep(df)


@dataclass(frozen=True)
class HashBucketLayout(Layout):
    """Hash-partition by a non-null key, so small lookups read only a few bucket directories.

    There is one bucket per shuffle partition, so rows just grouped by ``with_hash_prefix`` of the
    key are already partitioned by bucket. Full loads are assumed to come from such a step and are
    not shuffled. Each bucket is sorted by ``order``, so filters on it can skip most of each file.
    """

    order: tuple[str, ...] = ()
    partition_columns = (_BUCKET_COLUMN,)

    def arrange(self, df: DataFrame, key: str, is_load: bool) -> DataFrame:
        num_buckets = get_shuffle_partitions(df)
        partitioned = df if is_load else df.repartition(*with_hash_prefix([key]))
        bucket_name = concat_ws("-of-", _bucket_id(key, num_buckets), lit(num_buckets))
        return partitioned.withColumn(_BUCKET_COLUMN, bucket_name).sortWithinPartitions(
            _BUCKET_COLUMN, *self.order
        )

    def parts_for(
        self, root: Folder, commit_dirs: Sequence[str], keys: Lookup
    ) -> Sequence[str]:
        @cache
        def get_bucket_ids(num_buckets: int) -> set[int]:
            bucket_ids = keys.rows.select(_bucket_id(keys.key, num_buckets)).distinct()
            return {bucket_id for (bucket_id,) in bucket_ids.collect()}

        def may_contain_keys(name: str) -> bool:
            if match := _BUCKET_NAME_PATTERN.fullmatch(name):
                return int(match[1]) in get_bucket_ids(int(match[2]))
            # Files written with a different layout may contain any key.
            return name.endswith(".parquet")

        return [
            f"{commit_dir}/{name}"
            for commit_dir in commit_dirs
            for name in filter(may_contain_keys, root.names(commit_dir))
        ]

    def without_keys(self, df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        """Anti-join on plain equality, so downstream joins on the key can reuse the shuffle."""
        return df.join(keys, key, "left_anti")


def _bucket_id(key: str, num_buckets: int) -> Column:
    return pmod(F.hash(*with_hash_prefix([key])), lit(num_buckets))
