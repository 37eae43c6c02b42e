"""Data quality reports on the raw catalog and the effects of cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from shelfscope.functions.columns import with_hash_prefix, nulls_last_key
from shelfscope.operators.folds import group_count
from shelfscope.operators.skew import build_hot_key_condition
from shelfscope.plans.cleaning import ITEM_COLUMNS, DEDUP_ORDER

_TEXT_COLUMNS = ("id", "brand", "colors")


def catalog_profile(raw: DataFrame) -> DataFrame:
    """Profile each item column: null, distinct, empty and padded counts, and maximum length.

    The table is scanned once and pre-aggregated, so each distinct value is examined only once.
    """
    cells = [
        f"struct('{name}' AS name, {name} AS text, NULL AS time)"
        for name in _TEXT_COLUMNS
    ]
    cells.append("struct('date_added' AS name, NULL AS text, date_added AS time)")
    unpivoted = raw.selectExpr(f"inline(array({', '.join(cells)}))")
    value_counts = group_count(unpivoted, ["name", "text", "time"])
    # Add a zero-count row per column so that an empty table still gets a profile.
    placeholder_rows = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(ITEM_COLUMNS))).alias("name"), lit(0).alias("n")
    )

    def build_text_metric(metric_sql: str) -> Column:
        return when(col("name").isin(*_TEXT_COLUMNS), expr(metric_sql).cast("long"))

    profile = (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(if(text IS NULL AND time IS NULL, n, 0))").alias("n_null"),
            expr("count(text) + count(time)").alias("n_distinct"),
            build_text_metric("sum(if(text = '', n, 0))").alias("n_empty"),
            build_text_metric(r"sum(if(text <> btrim(text, ' \t'), n, 0))").alias(
                "n_padded"
            ),
            build_text_metric("max(length(text))").alias("max_length"),
        )
    )
    return profile.withColumnRenamed("name", "column_name")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count raw rows by cleaning ``outcome``. The counts sum to the total row count.

    ``recoverable`` counts products that are dropped because their first row is incomplete, even
    though they also have a complete row.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in ITEM_COLUMNS)
    products = raw.groupBy(*with_hash_prefix(["id"])).agg(
        count("*").alias("n"),
        F.min(nulls_last_key(*DEDUP_ORDER)).alias("first"),
        expr(f"bool_or({is_complete})").alias("has_complete_row"),
    )
    first_row_outcome = (
        when(isnull("id"), "null_id")
        .when(isnull("first.brand"), "null_brand")
        .when(isnull("first.colors"), "null_colors")
        .when(isnull("first.date_added"), "null_date")
        .otherwise("kept")
    )
    outcomes_sql = """stack(2,
        fate, 1L, has_complete_row AND fate <> 'kept',
        if(id IS NULL, fate, 'duplicate'), n - 1, false) AS (outcome, n, is_recoverable)"""
    outcomes = (
        products.withColumn("fate", first_row_outcome)
        .selectExpr(outcomes_sql)
        .filter("n > 0")
    )
    return outcomes.groupBy("outcome").agg(
        F.sum("n").alias("n_rows"), count_if("is_recoverable").alias("recoverable")
    )


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find ids with multiple distinct ``versions``, where it matters which row deduplication keeps.

    Most ids have one version. A single shuffle filters those out before the two additional
    shuffles needed for the distinct counts. Hot keys bypass this prefilter.
    """
    rows = raw.filter("id IS NOT NULL").select(*ITEM_COLUMNS)
    is_hot = build_hot_key_condition(rows, ["id"])
    non_hot_rows = rows if is_hot is None else rows.filter(~is_hot)
    versions = (
        group_count(non_hot_rows.repartition("id"), ITEM_COLUMNS)
        .withColumn(
            "siblings", count("*").over(Window.partitionBy(*with_hash_prefix(["id"])))
        )
        .filter("siblings > 1")
        .drop("siblings")
    )
    if is_hot is not None:
        versions = versions.unionByName(group_count(rows.filter(is_hot), ITEM_COLUMNS))
    products = versions.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("versions"),
        count_distinct("brand").alias("brands"),
        count_distinct("colors").alias("color_lists"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
    )
    return products.filter("versions > 1")
