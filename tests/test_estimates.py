"""Compare sketch-based estimates with exact values."""

import math

import pytest

from shelfscope.jobs import models
from shelfscope.plans import estimates
from tests.support import run_sql, get_dataset_dir, collect_sorted_tuples


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request, odd_tables):
    return odd_tables if request.param == "odd" else get_dataset_dir("sf0.1")


def query_exact_values(sql, data_dir):
    rows = (list(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {key: values for key, *values in rows}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_by_period = query_exact_values(
        """
        SELECT period, count(*), count(DISTINCT id), count(DISTINCT brand),
            len([c FOR c IN list_distinct(flatten(list(string_split(colors, ',')))) IF c <> ''])
        FROM catalog_rows,
            unnest([left(date_added::TEXT, 10), left(date_added::TEXT, 7), 'all']) periods (period)
        WHERE period IS NOT NULL GROUP BY period""",
        data_dir,
    )
    rows = collect_sorted_tuples(models.approx_distinct_by_period(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (period, exact[0]) for period, exact in exact_by_period.items()
    )
    for period, _, *approx_counts in rows:
        for estimate, exact in zip(
            approx_counts, exact_by_period[period][1:], strict=True
        ):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_by_day = query_exact_values(
        """
        SELECT strftime(received_at, '%Y-%m-%d'),
            list_sort(list((epoch_us(received_at) - epoch_us(date_added)) / 1e6))
        FROM (SELECT DISTINCT * FROM catalog_feed WHERE date_added IS NOT NULL) GROUP BY 1""",
        data_dir,
    )
    rows = collect_sorted_tuples(models.approx_feed_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(exact[0])) for day, exact in exact_by_day.items()
    )
    for day, n, *approx_quantiles in rows:
        (delays,) = exact_by_day[day]
        for q, estimate in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n) + 1
            assert (
                delays[max(min_rank, 1) - 1] <= estimate <= delays[min(max_rank, n) - 1]
            )


def assert_frequency_estimates(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        color for color, n in exact_counts.items() if n >= 0.005 * total
    } <= approx_counts.keys()
    for color, estimate in approx_counts.items():
        assert exact_counts[color] >= 0.004 * total
        assert abs(estimate - exact_counts[color]) <= 0.001 * total


def test_frequent_colors(spark, data_dir):
    exact_counts = query_exact_values(
        """
        SELECT argument, count(*) FROM lookup_requests WHERE route = 'color' AND argument <> ''
        GROUP BY argument""",
        data_dir,
    )
    approx_counts = dict(
        collect_sorted_tuples(models.approx_frequent_colors(spark, data_dir))
    )
    assert_frequency_estimates(
        approx_counts, {color: n for color, (n,) in exact_counts.items()}
    )


def test_frequent_colors_when_cardinality_exceeds_sketch_capacity(spark):
    colors_df = spark.range(600_000).selectExpr(
        "string(if(id % 2 = 0, id, -floor(sqrt(id) / 6))) AS color"
    )
    approx_counts = dict(
        collect_sorted_tuples(estimates.approx_frequent_colors(colors_df))
    )
    assert len(approx_counts) > 20
    assert_frequency_estimates(
        approx_counts, dict(collect_sorted_tuples(colors_df.groupBy("color").count()))
    )
