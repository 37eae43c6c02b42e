"""Tests for ML model accuracy on held-out products and reproducibility across runs."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import year

from shelfscope.jobs.models import TRAIN_BEFORE
from shelfscope.plans import palettes, recovery
from shelfscope.plans.cleaning import clean_catalog, deduplicate_by_id
from shelfscope.sources.tables import ITEM_SCHEMA, read_table
from tests.support import at, get_dataset_dir, collect_sorted_tuples

TITLED_ITEM_SCHEMA = f"{ITEM_SCHEMA}, title string"
EARLY = at("2024-03-31 23:59:59")
LATE = at(TRAIN_BEFORE)


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, get_dataset_dir("sf0.01"), "catalog_rows")


@pytest.fixture(scope="module")
def items(raw):
    return clean_catalog(raw)


def most_frequent(counts, k):
    return sorted(counts, key=lambda name: (-counts[name], name))[:k]


def parse_color_set(colors):
    return {token.strip(" ").lower() for token in colors.split(",")} - {""}


def test_brand_prediction_accuracy_on_held_out_products(raw):
    products = collect_sorted_tuples(deduplicate_by_id(raw, "title"))
    train_labels = {
        id_: brand
        for id_, brand, _, time, _ in products
        if brand and time and time < LATE
    }
    rows = collect_sorted_tuples(recovery.predict_brands(raw, TRAIN_BEFORE))
    assert [row[:2] for row in rows] == [
        row[:2] for row in products if row[0] not in train_labels
    ]
    classes = set(train_labels.values())
    assert {predicted for _, _, predicted in rows} <= classes
    assert (
        np.mean(
            [brand == predicted for _, brand, predicted in rows if brand in classes]
        )
        > 0.75
    )
    assert (
        collect_sorted_tuples(recovery.predict_brands(raw.repartition(7), TRAIN_BEFORE))
        == rows
    )


def test_main_color_prediction_accuracy_on_held_out_products(raw):
    main_colors = {
        id_: ((colors or "").split(",")[0].strip(" ").lower(), time)
        for id_, _, colors, time, _ in collect_sorted_tuples(
            deduplicate_by_id(raw, "title")
        )
    }
    train_labels = {
        id_: color
        for id_, (color, time) in main_colors.items()
        if color and time and time < LATE
    }
    label_by_color = {
        "": None,
        **{color: color for color in most_frequent(Counter(train_labels.values()), 20)},
    }
    rows = collect_sorted_tuples(recovery.predict_main_colors(raw, TRAIN_BEFORE))
    assert [row[:2] for row in rows] == [
        (id_, label_by_color.get(color, "other"))
        for id_, (color, _) in main_colors.items()
        if id_ not in train_labels
    ]
    assert np.mean([color == predicted for _, color, predicted in rows if color]) > 0.5


def test_prediction_uses_title_and_falls_back_to_most_frequent_brand(table):
    examples = [("Acme", "Acme Boot"), ("Acme", "Boot"), ("Acme", None)]
    examples += [("Birch", "BIRCH Clog")] * 2
    train_rows = [
        (f"t{n}", brand, "Red", EARLY, title)
        for n, (brand, title) in enumerate(examples)
    ]
    test_rows = [
        ("mislabelled", "Acme", "Red", LATE, "Birch Clog"),
        ("unbranded", "", "Red", EARLY, "Birch Clog"),
        ("undated", "Cedar", None, None, "?"),
        ("untitled", None, "Red", EARLY, None),
    ]
    assert collect_sorted_tuples(
        recovery.predict_brands(
            table(train_rows + test_rows, TITLED_ITEM_SCHEMA), TRAIN_BEFORE
        )
    ) == [
        ("mislabelled", "Acme", "Birch"),
        ("unbranded", "", "Birch"),
        ("undated", "Cedar", "Acme"),
        ("untitled", None, "Acme"),
    ]


def test_predictions_are_null_without_training_data(table):
    rows = [("a", "Acme", " Red ,Tan", LATE, "Boot"), ("b", None, ",Tan", EARLY, None)]
    raw = table(rows, TITLED_ITEM_SCHEMA)
    brands = collect_sorted_tuples(recovery.predict_brands(raw, TRAIN_BEFORE))
    assert brands == [("a", "Acme", None), ("b", None, None)]
    colors = collect_sorted_tuples(recovery.predict_main_colors(raw, TRAIN_BEFORE))
    assert colors == [("a", "other", None), ("b", None, None)]


def test_clusters_are_compact_converged_and_reproducible(items):
    color_sets_by_brand = defaultdict(list)
    for _, brand, colors, _ in collect_sorted_tuples(items):
        color_sets_by_brand[brand].append(parse_color_set(colors))
    top_colors = most_frequent(
        Counter(
            c
            for color_sets in color_sets_by_brand.values()
            for color_set in color_sets
            for c in color_set
        ),
        20,
    )
    rows = collect_sorted_tuples(palettes.brand_palette_clusters(items))
    large_brands = [
        (brand, len(color_sets))
        for brand, color_sets in color_sets_by_brand.items()
        if len(color_sets) >= 10
    ]
    assert [row[:2] for row in rows] == sorted(large_brands)

    brands, _, segments, distances = map(np.array, zip(*rows))
    features = np.array(
        [
            [
                np.mean([color in color_set for color_set in color_sets_by_brand[b]])
                for color in top_colors
            ]
            for b in brands
        ]
    )
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(squared_distances[np.arange(len(rows)), segments])
    assert np.mean(squared_distances.argmin(axis=1) == segments) > 0.99
    assert distances.sum() < 0.4 * ((features - features.mean(axis=0)) ** 2).sum()

    rerun_rows = collect_sorted_tuples(
        palettes.brand_palette_clusters(items.repartition(7))
    )
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in rows]


def test_fewer_brands_and_colors_than_clusters(table):
    rows = [
        (f"{brand}{n}", brand, "Red, red,", EARLY)
        for brand in ("", "Acme")
        for n in range(10)
    ]
    items = table([*rows, ("x", "Small", "Tan", EARLY)])
    clusters_df = palettes.brand_palette_clusters(items)
    assert collect_sorted_tuples(clusters_df) == [
        ("", 10, 0, 0.0),
        ("Acme", 10, 0, 0.0),
    ]
    suggestions_df = palettes.suggest_brand_colors(items).select("brand", "color")
    assert collect_sorted_tuples(suggestions_df) == [
        ("", "tan"),
        ("Acme", "tan"),
        ("Small", "red"),
    ]


def colors_by_brand(items):
    brand_colors = defaultdict(set)
    for _, brand, colors, _ in collect_sorted_tuples(items):
        brand_colors[brand] |= parse_color_set(colors)
    return brand_colors


def test_suggestions_match_reference_and_beat_popularity_baseline(items):
    is_train = year("date_added") < 2024
    train_colors = colors_by_brand(items.filter(is_train))
    test_colors = colors_by_brand(items.filter(~is_train))
    suggestions = defaultdict(list)
    segment_by_brand = {}
    for brand, _, color, _, segment in collect_sorted_tuples(
        palettes.suggest_brand_colors(items.filter(is_train))
    ):
        suggestions[brand].append(color)
        segment_by_brand[brand] = segment

    def get_top_unused_colors(brand, counts):
        return [
            color
            for color in most_frequent(counts, len(counts))
            if color not in train_colors[brand]
        ][:5]

    counts_by_segment = defaultdict(Counter)
    for brand, colors in train_colors.items():
        counts_by_segment[segment_by_brand[brand]].update(colors)
    assert suggestions == {
        brand: get_top_unused_colors(brand, counts_by_segment[segment_by_brand[brand]])
        for brand in train_colors
    }

    global_counts = sum(counts_by_segment.values(), Counter())
    hits = sum(
        len(test_colors[brand].intersection(suggestions[brand]))
        for brand in train_colors
    )
    baseline_hits = sum(
        len(test_colors[b].intersection(get_top_unused_colors(b, global_counts)))
        for b in train_colors
    )
    assert hits > 1.05 * baseline_hits
