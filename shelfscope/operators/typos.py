"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Each string is expanded into its single-character deletion variants. Two strings differ by an
insertion if one is a variant of the other, and by a substitution if deleting the same position in
both gives the same variant. Either way they share a blocking key. Strings must be non-empty and
are compared by code point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, overlay, sequence

from shelfscope.functions.columns import compact_key
from shelfscope.operators.joins import Lookup
from shelfscope.operators.skew import get_shuffle_partitions

# Insertions match at any position, so these sentinels replace it and mark which side is longer.
_KNOWN_IS_LONGER, _KNOWN_IS_SHORTER = -1, -2

# Each deletion is linear in string length, so a long string's positions are distributed in chunks.
_POSITIONS_PER_CHUNK = 256


def find_typo_edges(texts: DataFrame, column: str) -> DataFrame:
    """Return edges ``(a, b)`` connecting the ``compact_key`` of distinct strings one edit apart.

    Strings that differ by a substitution at the same position are linked to their minimum key. Hot
    keys cannot occur, since the alphabet size bounds the number of variants per position.
    """
    nodes = texts.select(column, compact_key(column).alias("a"))
    originals = nodes.selectExpr("a", "0 AS at", "a AS rest")
    variants = (
        _explode_deletion_keys(nodes, column)
        .drop(column)
        .unionByName(originals)
        .repartition("rest")
    )
    neighbors = variants.selectExpr(
        "a",
        "min(a) OVER (PARTITION BY rest, at) AS by_replacement",
        "if(min(at) OVER (PARTITION BY rest) = 0, rest, a) AS by_deletion",
    )
    edges = neighbors.select(
        "a", explode(array("by_replacement", "by_deletion")).alias("b")
    )
    return edges.filter("a <> b")


def min_within_one_edit(
    texts: DataFrame, known: DataFrame, column: str, value: str
) -> DataFrame:
    """Return the rows within one edit of a ``known`` string, with the minimum matching ``value``."""
    min_value = F.min(value).alias(value)
    texts, known = _filter_by_similar_length(
        texts, known, column
    ), _filter_by_similar_length(known, texts, column)
    known_keys = _build_blocking_keys(
        known, column, _KNOWN_IS_LONGER, _KNOWN_IS_SHORTER
    )
    keyed = texts.withColumn("_text", compact_key(column))
    distinct_texts = keyed.select("_text", column).distinct()
    query_keys = _build_blocking_keys(
        distinct_texts, column, _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER
    )
    matches = query_keys.join(
        known_keys.groupBy("rest", "at").agg(min_value), ["rest", "at"]
    )
    return keyed.join(matches.groupBy("_text").agg(min_value), "_text").drop("_text")


def _filter_by_similar_length(
    df: DataFrame, other_df: DataFrame, column: str
) -> DataFrame:
    """Keep strings whose length is within 1 of any in ``other_df``; only these can match."""
    length = F.length(column)
    lengths = other_df.select(
        explode(sequence(length - 1, length + 1)).alias("_length")
    ).distinct()
    return (
        Lookup(lengths, "_length")
        .keep(df.withColumn("_length", length))
        .drop("_length")
    )


def _build_blocking_keys(
    df: DataFrame, column: str, longer_tag: int, shorter_tag: int
) -> DataFrame:
    """Build blocking keys ``(rest, at)`` for substitutions and for both sides of an insertion."""
    positions = explode(array("at", lit(longer_tag)))
    originals = df.withColumns({"at": lit(shorter_tag), "rest": compact_key(column)})
    return (
        _explode_deletion_keys(df, column)
        .withColumn("at", positions)
        .unionByName(originals)
    )


def _explode_deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Return one row per deleted character, with its position ``at`` and variant key ``rest``."""
    length, start = F.length(column), col("_first")
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), length, lit(_POSITIONS_PER_CHUNK)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(df), column, "_first")
    end = least(start + _POSITIONS_PER_CHUNK - 1, length)
    positions = chunks.withColumn("at", explode(sequence(start, end))).drop("_first")
    return positions.withColumn("rest", compact_key(overlay(column, lit(""), "at", 1)))
