"""Entity resolution for relisted products and spelling variants.

Records that share a key are linked to a single representative rather than pairwise. The groups are
the connected components of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    length,
    lower,
    min_by,
    negative,
    struct,
    translate,
    trim,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.columns import compact_key
from shelfscope.operators.components import connected_components
from shelfscope.operators.folds import group_count
from shelfscope.operators.joins import Lookup
from shelfscope.operators.skew import with_group_totals
from shelfscope.operators.typos import min_within_one_edit, find_typo_edges
from shelfscope.plans.colors import explode_colors

# Shorter names are within one edit of too many unrelated names.
MIN_BRAND_TYPO_LENGTH = 8
MIN_COLOR_TYPO_LENGTH = 4
IGNORED_BRAND_CHARS = " \t.'"


def duplicate_listing_groups(raw: DataFrame) -> DataFrame:
    """Group ids transitively by shared barcode, adding each id's ``group_id`` and ``group_size``.

    Empty and all-zero barcodes are placeholders and do not create links.
    """
    listings = raw.filter("id IS NOT NULL").select("id", "barcode")
    with_barcode = listings.filter("btrim(barcode, '0') <> ''")
    edges = with_group_totals(with_barcode, "barcode", a=F.min("id")).selectExpr(
        "a", "id AS b"
    )
    components = connected_components(edges.filter("a <> b"))
    groups = with_group_totals(
        components, "component", group_id=F.min("node"), group_size=count("*")
    )
    ids = listings.select("id").distinct()
    return ids.join(groups.withColumnRenamed("node", "id"), "id", "left").selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1L) AS group_size",
    )


def brand_alias_groups(raw: DataFrame) -> DataFrame:
    """Map each brand to its canonical spelling, ``usual_brand``: the variant with the most rows.

    Spellings are linked if they are equal ignoring case, spaces, periods and apostrophes, or if
    their normalized forms meet the minimum length and are one edit apart.
    """
    normalized = translate(lower("brand"), IGNORED_BRAND_CHARS, "")
    brand_counts = (
        raw.filter("brand IS NOT NULL").groupBy("brand").agg(count("*").alias("n_rows"))
    )
    brands = checkpoint(brand_counts.withColumn("form", normalized))
    forms = (
        brands.filter(length("form") >= MIN_BRAND_TYPO_LENGTH).select("form").distinct()
    )
    components = Lookup(connected_components(find_typo_edges(forms, "form")), "node")
    grouped = components.attach(
        brands.withColumn("node", compact_key("form")), "left"
    ).selectExpr("brand", "n_rows", "coalesce(component, node) AS component")
    canonical_brand = min_by("brand", struct(negative("n_rows"), "brand"))
    resolved = with_group_totals(
        checkpoint(grouped),
        "component",
        usual_brand=canonical_brand,
        group_size=count("*"),
    )
    return resolved.select("brand", "n_rows", "usual_brand", "group_size")


def suggest_color_corrections(color_requests: DataFrame, items: DataFrame) -> DataFrame:
    """Suggest a correction for each requested ``color`` that matches no items.

    ``color_requests`` has ``request_id`` and ``color`` columns. Known colors that differ only in
    case and surrounding spaces take priority (``kind`` "spelling"), then those one edit away
    ("typo"). Ties go to the color with the most ``items``. If nothing matches, ``suggestion``,
    ``items`` and ``kind`` are null.
    """
    normalized = lower(trim("color"))
    is_long_enough = length("form") >= MIN_COLOR_TYPO_LENGTH
    known_colors = checkpoint(
        group_count(explode_colors(items, distinct=True), ["color"])
    )
    requested = color_requests.filter("color <> ''").groupBy("color")
    requested = requested.agg(count_distinct("request_id").alias("requests"))
    unmatched = checkpoint(
        requested.join(known_colors, "color", "left_anti").withColumn(
            "form", normalized
        )
    )

    sort_key = struct(negative("n"), "color", "n")
    forms = known_colors.groupBy(normalized.alias("form")).agg(
        F.min(sort_key).alias("match")
    )
    typo_matches = min_within_one_edit(
        unmatched.filter(is_long_enough), forms.filter(is_long_enough), "form", "match"
    )
    suggestions = unmatched.join(
        forms.withColumnRenamed("match", "spelling"), "form", "left"
    ).join(typo_matches.selectExpr("color", "match AS typo"), "color", "left")
    return suggestions.selectExpr(
        "color",
        "requests",
        "coalesce(spelling, typo).color AS suggestion",
        "coalesce(spelling, typo).n AS items",
        "CASE WHEN spelling IS NOT NULL THEN 'spelling' WHEN typo IS NOT NULL THEN 'typo' END kind",
    )
