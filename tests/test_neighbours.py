"""Boundary tests comparing operators that avoid all-pairs joins with brute-force results."""

import random
from datetime import date, timedelta

import pytest

from listing_lake.operators import graphs
from listing_lake.operators.conversion import filter_valid_dates
from listing_lake.operators.municipalities import build_canonical_names
from listing_lake.operators.relistings import cluster_relistings
from listing_lake.operators.valuation import value_from_comparables
from listing_lake.queries import market, market_sql
from tests.builders import LISTING, listings, scrapes, values
from tests.comparison import assert_matches_sql
from tests.odd_data import write_tables


def day(offset_days):
    return str(date(2021, 1, 1) + timedelta(offset_days))


@pytest.mark.parametrize("edges_per_task", [1, 100_000])
def test_clusters_of_random_listings_match_all_pairs_sql(
    spark, tmp_path, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graphs, "MAX_EDGES_PER_TASK", edges_per_task)
    rng = random.Random(11)
    # About four edges per listing, which gives clusters of all sizes.
    overrides = [
        {
            "price": round(200_000 * 3 ** rng.random()),
            "scraping_date": day(rng.randrange(800)),
        }
        for _ in range(1500)
    ]
    rows = [
        {**LISTING, **override, "id": str(i)} for i, override in enumerate(overrides)
    ]
    write_tables(tmp_path, {"stored_listings": rows})
    clusters_df = market.relisting_clusters(spark, str(tmp_path))
    assert_matches_sql(clusters_df, market_sql.RELISTING_CLUSTERS, tmp_path)


@pytest.mark.parametrize(("days", "extra", "size"), [(30, 0, 2), (31, 0, 1), (0, 1, 1)])
def test_match_thresholds_are_inclusive_at_any_price_bucket_offset(
    spark, days, extra, size
):
    pairs_df = spark.range(400_000, 480_000).selectExpr(
        "string(id) AS id",
        "'Bern' AS municipality",
        "'house' AS property_type",
        "double(id div 2) AS living_area",
        f"double(id div 2 * (50 + id % 2) + id % 2 * {extra}) AS price",
        f"date_add('2021-01-01', int(id % 2 * {days})) AS day",
    )
    assert values(
        cluster_relistings(pairs_df).select("cluster_size").distinct(), "*"
    ) == [size]


@pytest.mark.parametrize(("max_age", "tolerance"), [(365, 10), (7, 0), (30, 23)])
def test_comparable_counts_match_brute_force(spark, max_age, tolerance):
    rng = random.Random(13)
    samples = [(rng.randrange(400), rng.uniform(0.1, 60)) for _ in range(600)]
    stored_df = listings(
        spark, *({"scraping_date": day(n), "living_area": area} for n, area in samples)
    )
    expected = [
        sum(
            0 < target_day - n <= max_age
            and abs(target_area // 1 - area // 1) <= tolerance
            for n, area in samples
        )
        for target_day, target_area in samples
    ]
    valuations_df = value_from_comparables(
        filter_valid_dates(stored_df), max_age, tolerance
    )
    assert [
        count for _, count in values(valuations_df, "id", "comparables")
    ] == expected


def test_typos_resolve_transitively_and_equally_frequent_names_do_not_merge(spark):
    counts = {
        "Bern": 5,
        "BERN ": 4,
        "Born": 8,
        "Bor": 3,
        "or": 2,
        "Wil": 2,
        "Wyl": 2,
        "Wal": 1,
    }
    raw_df = scrapes(
        spark, *({"municipality": name} for name in counts for _ in range(counts[name]))
    )
    assert dict(values(build_canonical_names(raw_df), "municipality", "canonical")) == {
        **dict.fromkeys(["Bern", "BERN ", "Born", "Bor", "or"], "Bern"),
        **{"Wil": "Wil", "Wyl": "Wyl", "Wal": "Wil"},
    }
