"""Tests that sketches and samples match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from listing_lake.operators import profiling
from listing_lake.queries import estimates, quality
from listing_lake.queries.common_sql import SCRAPES_CTES
from listing_lake.sources import dataset
from tests.builders import scrapes, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["large", "odd"])
def folder(request, data_dirs):
    return data_dirs[request.param]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        """
        SELECT period, count(*), count(DISTINCT id) FROM raw_listings,
            unnest([strftime(feed_date, '%Y-%m'), strftime(feed_date, '%Y'), 'all']) AS p(period)
        WHERE id IS NOT NULL GROUP BY period ORDER BY period
        """,
        folder,
    ).fetchall()
    estimated = sorted(estimates.approx_distinct_listings(spark, folder).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_approx_percentiles_are_observed_prices_within_rank_tolerance(spark, folder):
    query = f"""
        WITH {SCRAPES_CTES} SELECT property_type, list(price_per_square_meter) FROM valid GROUP BY 1
    """
    prices = {
        property_type: sorted(group)
        for property_type, group in run_sql(query, folder).fetchall()
    }
    estimated = estimates.approx_unit_price_percentiles(spark, folder).collect()
    assert Counter(row.property_type for row in estimated) == dict.fromkeys(prices, 7)
    for property_type, percentile, count, price in estimated:
        min_rank = bisect_left(prices[property_type], price) + 1
        max_rank = bisect_right(prices[property_type], price)
        tolerance = 0.001 * count + 1
        assert count == len(prices[property_type]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, folder
):
    estimated = estimates.approx_frequent_values(spark, folder).collect()
    for field in ("id", "municipality", "raw_price"):
        query = f"SELECT {field}, count(*) FROM raw_listings WHERE {field} NOTNULL GROUP BY 1"
        exact = Counter(dict(run_sql(query, folder).fetchall()))
        row_count = exact.total()
        reported = {row.value: row for row in estimated if row.field == field}
        assert {
            value for value in exact if exact[value] >= 0.005 * row_count
        } <= reported.keys()
        for value, row in reported.items():
            assert row.field_rows == row_count and exact[value] >= 0.004 * row_count
            assert abs(row.estimated_count - exact[value]) <= 0.001 * row_count


def test_samples_up_to_twenty_rejected_records_per_reason(spark, folder):
    rejects = run_sql(
        f"""
        WITH {SCRAPES_CTES}
        SELECT seq, reject_reason, count(*) OVER (PARTITION BY reject_reason),
            id, raw_price, living_area
        FROM labelled WHERE reject_reason IS NOT NULL
        """,
        folder,
    ).fetchall()
    sample = quality.sample_rejects_for_review(spark, folder).collect()
    sampled_seqs = {row.seq for row in sample}
    assert_same_rows(sample, [row for row in rejects if row[0] in sampled_seqs])
    expected_sizes = {reason: min(total, 20) for _, reason, total, *_ in rejects}
    assert Counter(row.reject_reason for row in sample) == expected_sizes


def test_sample_is_independent_of_row_order_and_partitioning(spark, data_dirs):
    raw_df = dataset.raw_listings(spark, data_dirs["odd"])
    shuffled_df = raw_df.repartition(5).sortWithinPartitions("raw_price")
    first, second = (
        values(profiling.sample_rejects(df), "seq") for df in (raw_df, shuffled_df)
    )
    assert first == second


def test_sample_is_uniform_across_the_feed(spark):
    raw_df = scrapes(spark, *[{"raw_price": "none"}] * 4000)
    bin_counts = Counter(
        seq // 1000 for seq in values(profiling.sample_rejects(raw_df, 800), "seq")
    )
    assert list(bin_counts.values()) == pytest.approx([200] * 4, abs=40)
