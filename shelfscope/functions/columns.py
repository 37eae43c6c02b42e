"""Helpers for column references and for sort, grouping and lookup keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)

ColumnOrName = Column | str

_DIGEST_LENGTH = 64


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nulls_last_key(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, each ascending with nulls last.

    The values remain accessible as struct fields under their original names.
    """
    fields = []
    for name in column_names:
        fields += [isnull(name).alias(f"_no_{name}"), name]
    return struct(*fields)


def with_hash_prefix(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash to the grouping keys to speed up sorting without changing the groups.

    Spark's sorter compares an eight-byte key prefix before comparing full rows. Generated ids
    often share that prefix, whereas their hashes differ.
    """
    return [xxhash64(*keys), *keys]


def compact_key(text: ColumnOrName) -> Column:
    """Return a compact shuffle key: ``text`` itself if short, otherwise its SHA-256 digest.

    Unhashed values are always shorter than a digest, so they cannot collide with one.
    """
    is_short = octet_length(text) < _DIGEST_LENGTH
    return when(is_short, as_column(text)).otherwise(sha2(text, 256))


def lookup_key(prefix: str, column: ColumnOrName, lower: bool = False) -> Column:
    """A namespaced key such as ``recent:2024-01-15`` or, with ``lower``, ``color:navy blue``."""
    text = as_column(column).cast("string")
    return concat(lit(f"{prefix}:"), F.lower(text) if lower else text)
