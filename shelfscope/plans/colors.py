"""Queries for the latest items by color.

A color must match a whole token of an item's list exactly: ``Blue`` does not match ``blue``,
``Navy Blue`` or ``Red, Blue``. An item that lists a color twice yields two rows.
``ignore_case`` and ``distinct`` relax these rules. Empty strings are not treated as colors.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lower,
    sort_array,
    struct,
    transform,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.columns import compact_key
from shelfscope.functions.json_text import to_json
from shelfscope.functions.tokens import split_tokens, token_set
from shelfscope.operators.joins import Lookup
from shelfscope.operators.ranking import top_k, top_per_group
from shelfscope.operators.rows import explode_with_position
from shelfscope.operators.substrings import find_occurrences
from shelfscope.operators.tokens import filter_token
from shelfscope.plans.cleaning import ITEM_COLUMNS
from shelfscope.plans.recent import newest_first
from shelfscope.sources.documents import document_members
from shelfscope.sources.tables import rows_source

ITEMS_PER_COLOR = 10


def explode_colors(
    items: DataFrame, ignore_case: bool = False, distinct: bool = False
) -> DataFrame:
    """Explode items into one row per listed ``color``, lowercased if ``ignore_case`` is set."""
    text = lower("colors") if ignore_case else col("colors")
    colors = token_set(text) if distinct else split_tokens(text)
    return items.select(explode(colors).alias("color"), "*").filter("color <> ''")


def color_keys(colors: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the distinct non-empty ``color`` values, normalized as in ``explode_colors``."""
    color = lower("color") if ignore_case else col("color")
    return colors.filter("color <> ''").select(color.alias("color")).distinct()


def get_latest_entries(
    entries: DataFrame, k: int = ITEMS_PER_COLOR, colors: Lookup | None = None
) -> DataFrame:
    """Return the ``k`` latest entries per color, ranked as ``pos``, optionally only for ``colors``.

    Each task keeps only ``k`` entries per color before any shuffle. If ``colors`` is too large to
    broadcast, it is joined after the top-k step, which has removed the skew from hot keys.
    """
    if colors is None:
        return top_per_group(entries, ["color"], newest_first(), k)
    if colors.keys_are_small:
        return get_latest_entries(colors.keep(entries), k)
    return colors.keep(get_latest_entries(entries, k))


def latest_by_color(
    items: DataFrame,
    color: str | None,
    k: int = ITEMS_PER_COLOR,
    ignore_case: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Return the ``k`` latest items for one color, each with its ``pos`` and full color list."""
    matches = filter_token(items, "colors", color or None, ignore_case, distinct)
    return _select_listing_columns(top_k(matches, newest_first(), k))


def latest_per_color(
    items: DataFrame,
    k: int = ITEMS_PER_COLOR,
    ignore_case: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Compute ``latest_by_color`` for every ``color`` in the catalog in a single pass."""
    return _select_listing_columns(
        get_latest_entries(explode_colors(items, ignore_case, distinct), k), "color"
    )


def latest_for_colors(
    items: DataFrame,
    colors: Iterable[str | None],
    k: int = ITEMS_PER_COLOR,
    ignore_case: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Compute ``latest_by_color`` for each ``color`` in ``colors`` in a single pass."""
    colors_df = rows_source(
        items.sparkSession, [(color,) for color in colors], "color string"
    )
    requested = Lookup(color_keys(colors_df, ignore_case), "color")
    return _select_listing_columns(
        get_latest_entries(explode_colors(items, ignore_case, distinct), k, requested),
        "color",
    )


def latest_per_color_substring(items: DataFrame, k: int = ITEMS_PER_COLOR) -> DataFrame:
    """Return the ``k`` latest items for every ``color`` in the catalog, using substring matching.

    A color has no comma, so every match lies within a single token, and the color's latest items
    are among the latest items of the tokens that contain it. Only the vocabulary is searched.
    """
    latest = checkpoint(get_latest_entries(explode_colors(items, distinct=True), k))
    vocabulary = Lookup(latest.filter("pos = 1").select("color"), "color")
    token = compact_key("color").alias("token")
    occurrences = find_occurrences(
        vocabulary.rows.select(token, "color"), "color", vocabulary
    )
    candidates = occurrences.join(latest.select(token, *ITEM_COLUMNS), "token")
    matches = candidates.select("color", *ITEM_COLUMNS)
    top_matches = top_per_group(matches, ["color"], newest_first(), k, distinct=True)
    return top_matches.select("color", "pos", *ITEM_COLUMNS)


def collect_results(latest_entries: DataFrame) -> DataFrame:
    """Aggregate ``get_latest_entries`` output into an ordered ``items`` array per ``color``."""
    ranked_items = collect_list(struct("pos", struct(*ITEM_COLUMNS).alias("item")))
    return latest_entries.groupBy("color").agg(
        sort_array(ranked_items)["item"].alias("items")
    )


def with_payload(results: DataFrame) -> DataFrame:
    """Add a ``payload`` column with each color's ``items`` serialized as a JSON response array."""
    documents = transform("items", lambda item: struct(*document_members(item)))
    return results.withColumn("payload", to_json(documents))


def explode_results(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each color's ``items`` into rows. A color with none gets one row with ``pos`` 0."""
    rows = explode_with_position(results, "items", "item", outer=True)
    return _select_listing_columns(
        rows.select("color", *extra_cols, "pos", "item.*"), "color", *extra_cols
    )


def _select_listing_columns(entries: DataFrame, *leading_cols: str) -> DataFrame:
    colors = split_tokens("colors").alias("colors")
    return entries.select(*leading_cols, "pos", "id", "brand", colors, "date_added")
