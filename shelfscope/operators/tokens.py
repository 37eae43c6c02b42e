"""Operators on a column that holds a comma-separated list.

Search values are always passed to Spark as literals, never interpolated into SQL strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, lit, lower

from shelfscope.functions.tokens import split_tokens
from shelfscope.operators.rows import explode_with_position


def explode_tokens(df: DataFrame, column: str, out: str) -> DataFrame:
    """Return one row per token, as ``out`` with its ``pos``. ``column`` becomes the token array."""
    return explode_with_position(
        df.withColumn(column, split_tokens(column)), column, out
    )


def distinct_tokens(df: DataFrame, column: str, out: str) -> DataFrame:
    """Return the distinct tokens, including the empty token if present."""
    return df.select(explode(split_tokens(column)).alias(out)).distinct()


def distinct_token_lists(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct lists as arrays. Token order and duplicate tokens are significant."""
    return df.select(column).distinct().select(split_tokens(column).alias(column))


def filter_token(
    df: DataFrame,
    column: str,
    token: str | None,
    ignore_case: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Return each row once per token equal to ``token``, or at most once with ``distinct``."""
    text = col(column)
    search_token = lit(token).cast("string")
    if ignore_case:
        text = lower(text)
        search_token = lower(search_token)
    # This cheap substring prefilter drops most rows before they are split.
    candidates = df.filter(text.contains(search_token))
    if distinct:
        return candidates.filter(array_contains(split_tokens(text), search_token))
    tokens = candidates.withColumn("_token", explode(split_tokens(text)))
    return tokens.filter(col("_token") == search_token).drop("_token")


def filter_substring(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Keep rows whose unsplit list contains the literal ``substring``."""
    return df.filter(col(column).contains(substring))


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose unsplit list contains a match for the Java regular expression ``pattern``."""
    return df.filter(col(column).rlike(pattern))
