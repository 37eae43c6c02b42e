"""Tokenize delimited strings, such as the color list ``Black,Navy Blue``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
)

from shelfscope.functions.columns import ColumnOrName

SEPARATOR = ","


def split_tokens(text: ColumnOrName, sep: str = SEPARATOR) -> Column:
    """Split on the literal ``sep``, preserving whitespace, duplicates and empty tokens."""
    return split(text, re.escape(sep))


def token_set(text: ColumnOrName) -> Column:
    """Return the distinct non-empty tokens without normalizing them."""
    return array_distinct(array_remove(split_tokens(text), ""))


def plain_tokens(text: ColumnOrName) -> Column:
    """Return all tokens in order, trimmed and lowercased."""
    return transform(split_tokens(text), lambda token: lower(trim(token)))


def words(text: ColumnOrName) -> Column:
    """Extract distinct lowercase alphanumeric words. Return an empty array for null input."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def not_followed_by_space(text: str) -> str:
    """Build a regex that matches the literal ``text`` unless it is followed by a space.

    For example, ``Blue`` matches ``Navy Blue`` and ``Blueberry`` but not ``Blue Suede``.
    """
    return re.escape(text) + "(?! )"
