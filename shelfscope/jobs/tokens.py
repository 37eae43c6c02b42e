"""Jobs that tokenize color lists and filter items by color."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from shelfscope.functions import tokens as token_functions
from shelfscope.functions.times import day_key
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators import rows, tokens
from shelfscope.plans.cleaning import read_items

_BLUE_NOT_FOLLOWED_BY_SPACE = token_functions.not_followed_by_space("Blue")


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's color list into an array."""
    colors = token_functions.split_tokens("colors")
    return read_items(spark, data_dir).select("id", colors.alias("colors"))


SPLIT_TOKENS_SQL = f"SELECT id, {sql.TOKENS} AS colors FROM {sql.ITEMS}"


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ``colors`` array, ``first_color`` and ``day`` columns for browsing items."""
    colors = token_functions.split_tokens("colors")
    column_exprs = {
        "first_color": get(colors, 0),
        "colors": colors,
        "day": day_key("date_added"),
    }
    return rows.derive_columns(
        read_items(spark, data_dir), column_exprs, drop=["date_added"]
    )


DERIVE_COLUMNS_SQL = f"""
SELECT id, brand, {sql.TOKENS} AS colors, split_part(colors, ',', 1) AS first_color,
    {sql.DAY} AS day
FROM {sql.ITEMS}
"""


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode items into one row per listed color, keeping the full color list on each row."""
    return tokens.explode_tokens(read_items(spark, data_dir), "colors", "color").select(
        "id", "pos", "color", "colors"
    )


EXPLODE_TOKENS_SQL = f"""
SELECT id, generate_subscripts(colors, 1) AS pos, unnest(colors) AS color, colors
FROM ({SPLIT_TOKENS_SQL})
"""


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct colors in the catalog."""
    return tokens.distinct_tokens(read_items(spark, data_dir), "colors", "color")


DISTINCT_TOKENS_SQL = f"SELECT DISTINCT unnest({sql.TOKENS}) AS color FROM {sql.ITEMS}"


def distinct_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct color lists in the catalog."""
    return tokens.distinct_token_lists(read_items(spark, data_dir), "colors")


DISTINCT_TOKEN_LISTS_SQL = f"SELECT DISTINCT {sql.TOKENS} AS colors FROM {sql.ITEMS}"


def filter_token(spark: SparkSession, data_dir: str, color: str = "Blue") -> DataFrame:
    """Return items with a token that exactly matches ``color``, once per occurrence."""
    return tokens.filter_token(read_items(spark, data_dir), "colors", color)


FILTER_TOKEN_SQL = (
    f"SELECT * EXCLUDE (color) FROM {sql.entries(sql.ITEMS)} WHERE color = 'Blue'"
)


def filter_substring(
    spark: SparkSession, data_dir: str, text: str = "Blue"
) -> DataFrame:
    """Return items whose color list contains ``text`` as a substring."""
    return tokens.filter_substring(read_items(spark, data_dir), "colors", text)


FILTER_SUBSTRING_SQL = f"SELECT * FROM {sql.ITEMS} WHERE contains(colors, 'Blue')"


def filter_regex(
    spark: SparkSession, data_dir: str, pattern: str = _BLUE_NOT_FOLLOWED_BY_SPACE
) -> DataFrame:
    """Return items whose color list matches the regex ``pattern``."""
    return tokens.filter_regex(read_items(spark, data_dir), "colors", pattern)


FILTER_REGEX_SQL = (
    f"SELECT * FROM {sql.ITEMS} WHERE regexp_matches(colors, 'Blue([^ ]|$)')"
)
