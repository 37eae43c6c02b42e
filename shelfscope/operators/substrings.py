"""Multi-pattern literal substring search using equi-joins.

A prefix index maps the first few bytes of each pattern to the lengths of the patterns with that
prefix. Each text offset is looked up in the index, and substrings of only those lengths are
extracted and joined to the patterns. The work per text thus does not grow with the pattern count.

Offsets are in UTF-8 bytes, which allows constant-time access. A byte-level match of valid UTF-8
always falls on character boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, length, lit

from shelfscope.operators.joins import Lookup

# Patterns are indexed by a prefix of this many bytes, or by their first byte if they are shorter.
_PREFIX_BYTES = 4


def find_occurrences(texts: DataFrame, column: str, patterns: Lookup) -> DataFrame:
    """Return one row per occurrence of a non-empty pattern in ``column``, including overlaps.

    ``column`` is replaced by the matched pattern, named after ``patterns.key``, and a
    ``before_space`` flag that indicates whether the match is immediately followed by a space.
    """
    other_cols = [name for name in texts.columns if name != column]
    prefixes = (
        texts.select(*other_cols, col(column).cast("binary").alias("_bytes"))
        .withColumn("_width", explode(lit([1, _PREFIX_BYTES])))
        .filter("_width <= length(_bytes)")
        .withColumn("_start", expr("explode(sequence(1, length(_bytes) - _width + 1))"))
        .withColumn("_head", expr("string(substring(_bytes, _start, _width))"))
    )
    candidates = (
        _lengths_by_prefix(patterns)
        .attach(prefixes)
        .withColumn("_length", explode("_lengths"))
        .filter("_start + _length - 1 <= length(_bytes)")
        .select(
            *other_cols,
            expr("string(substring(_bytes, _start, _length))").alias(patterns.key),
            expr("string(substring(_bytes, _start + _length, 1)) = ' '").alias(
                "before_space"
            ),
        )
    )
    return patterns.keep(candidates)


def _lengths_by_prefix(patterns: Lookup) -> Lookup:
    pattern_bytes = patterns.rows.select(
        col(patterns.key).cast("binary").alias("_bytes")
    )
    prefix_length = f"if(length(_bytes) < {_PREFIX_BYTES}, 1, {_PREFIX_BYTES})"
    prefix = expr(f"string(substring(_bytes, 1, {prefix_length}))").alias("_head")
    lengths = collect_set(length("_bytes")).alias("_lengths")
    return Lookup(pattern_bytes.groupBy(prefix).agg(lengths), "_head")
