"""Brand segmentation by color palette, and color recommendations for each brand.

Colors are lowercased and trimmed before comparison. A brand's *profile* is a feature vector with
the fraction of its items that list each of the catalog's most frequent colors.
"""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from shelfscope.cluster import checkpoint, run_concurrently
from shelfscope.functions.tokens import plain_tokens
from shelfscope.operators.folds import most_frequent_values, group_count
from shelfscope.operators.joins import Lookup
from shelfscope.operators.ranking import number_in_group, top_per_group
from shelfscope.plans.brands import count_desc_order

PROFILE_COLORS = 20
# Profiles of brands with fewer items are too noisy to train on.
MIN_ITEMS = 10

# With a single initialization, k-means misses the best clustering about half the time.
_KMEANS_RESTARTS = 6
_PROFILES_PER_TASK = 200_000
_QUANTIZATION_SCALE = 2**20


def brand_palette_clusters(items: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a k-means ``segment`` to each brand with at least ``MIN_ITEMS`` items.

    ``distance`` is the squared distance from the brand's profile to the segment's centroid.
    """
    profiles = checkpoint(
        _build_profiles(_count_brand_colors(items)).filter(col("n") >= MIN_ITEMS)
    )
    brands = _assign_segments(profiles, profiles, num_segments)
    centroid_sql = ", ".join(f"avg(profile[{i}])" for i in range(PROFILE_COLORS))
    centroids = brands.groupBy("segment").agg(
        expr(f"array({centroid_sql})").alias("mean")
    )
    centroid_map = centroids.selectExpr(
        "map_from_entries(collect_list(struct(segment, mean)))"
    ).scalar()
    distance = "aggregate(zip_with(profile, mean, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    return brands.withColumn("mean", centroid_map[col("segment")]).selectExpr(
        "brand", "n", "segment", f"{distance} AS distance"
    )


def suggest_brand_colors(
    items: DataFrame, k: int = 5, num_segments: int = 6
) -> DataFrame:
    """Recommend up to ``k`` new colors for each brand, ranked by popularity in its segment.

    ``score`` is the fraction of brands in the ``segment`` that offer the color. For a brand with
    ``m`` colors, the top ``k`` are always within the first ``m + k`` of the segment's ranking,
    which avoids a cross join of brands and colors.
    """
    color_counts = _count_brand_colors(items)
    profiles = checkpoint(_build_profiles(color_counts))
    brands = _assign_segments(
        profiles, profiles.filter(col("n") >= MIN_ITEMS), num_segments
    )
    brands = Lookup(brands.drop("profile"), "brand")
    existing_colors = color_counts.filter("color IS NOT NULL").select("brand", "color")

    brand_counts = group_count(brands.attach(existing_colors), ["segment", "color"])
    ranking = number_in_group(brand_counts, ["segment"], count_desc_order("color"))
    # Safe to broadcast: one row per segment.
    segment_sizes = broadcast(brands.rows.groupBy("segment").count())
    scored = ranking.join(segment_sizes, "segment").selectExpr(
        "struct(segment, pos AS rank) AS place", "color", "n / count AS score"
    )

    ranks = sequence(lit(1), col("colors") + k)
    brand_ranks = brands.rows.withColumn("rank", explode(ranks))
    brand_ranks = brand_ranks.withColumn("place", struct("segment", "rank"))
    candidates = (
        Lookup(scored, "place")
        .attach(brand_ranks)
        .join(existing_colors, ["brand", "color"], "left_anti")
    )
    suggestions = top_per_group(candidates, ["brand"], ["rank"], k)
    return suggestions.select("brand", "pos", "color", "score", "segment")


def _count_brand_colors(items: DataFrame) -> DataFrame:
    """Count items (``n``) per brand and color. The row with a null color holds the brand total."""
    colors = array_distinct(array_remove(plain_tokens("colors"), ""))
    color = explode(array_append(colors, lit(None).cast("string")))
    return checkpoint(group_count(items.withColumn("color", color), ["brand", "color"]))


def _build_profiles(color_counts: DataFrame) -> DataFrame:
    """Return each brand's item count ``n``, number of ``colors`` and ``profile`` vector."""
    top_colors = most_frequent_values(
        color_counts.filter("color IS NOT NULL"), "color", PROFILE_COLORS, weight="n"
    )
    feature_index = array_position(lit(top_colors).cast("array<string>"), col("color"))
    counts_sql = ", ".join(
        f"sum(if(axis = {i + 1}, n, 0))" for i in range(PROFILE_COLORS)
    )
    brands = (
        color_counts.withColumn("axis", feature_index)
        .groupBy("brand")
        .agg(
            F.max("n").alias("n"),
            count("color").alias("colors"),
            expr(f"array({counts_sql})").alias("counts"),
        )
    )
    return brands.selectExpr(
        "brand", "n", "colors", "transform(counts, c -> c / n) AS profile"
    )


def _assign_segments(
    profiles: DataFrame, train_df: DataFrame, num_segments: int
) -> DataFrame:
    """Fit k-means on ``train_df`` and assign each row of ``profiles`` to its nearest ``segment``.

    K-means initialization depends on partitioning, and its floating-point sums depend on order.
    For deterministic results on any cluster, the training data is partitioned and sorted by content
    alone, and features are quantized to binary fractions, which sum exactly.
    """
    train_count = train_df.count()
    if train_count == 0:
        return profiles.withColumn("segment", lit(0))
    quantized = f"transform(profile, share -> rint(share * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE})"
    features = array_to_vector(expr(quantized))
    num_partitions = math.ceil(train_count / _PROFILES_PER_TASK)
    partitioned = train_df.repartition(num_partitions, "brand").sortWithinPartitions(
        "brand"
    )
    train_features = checkpoint(partitioned.select(features.alias("features")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, solver="row", predictionCol="segment"
        )
        return kmeans.fit(train_features)

    models = run_concurrently(train_features.sparkSession, fit, range(_KMEANS_RESTARTS))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / train_count, 9)
    )
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
