"""Tests for skew-handling code paths, triggered on small data by lowering size thresholds."""

import math
import random
from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise, product
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from listing_lake.operators import clipping, graphs, keys, repairs, sequences, skew
from listing_lake.operators.changes import diff_listings
from listing_lake.operators.conversion import get_first_valid_scrapes
from listing_lake.operators.filters import apply_business_filter
from listing_lake.operators.sequences import (
    range_bucket_index,
    with_nearest,
    with_previous,
)
from listing_lake.queries import all_queries
from listing_lake.queries.market import clipped_price_bands
from listing_lake.schema import UNIT_PRICE
from listing_lake.sources import dataset
from tests.builders import make_df, listings, scrapes, values
from tests.comparison import assert_matches_sql, assert_same_rows, sql_statements


@pytest.fixture
def nothing_fits(monkeypatch, configure):
    """Disable broadcast joins and lower the salting threshold so a few rows make a hot key."""
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def largest_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return sizes[-1] / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, nothing_fits, how):
    df = spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 50), 7) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS value")
    joined_df = skew.Lookup(lookup_df, ["key"]).join_to(df, how)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_salted_lookup_preserves_columns_of_any_name_and_type(spark, nothing_fits):
    names = ("`a.b`", "`c``d`", "hashed", "salts", "SALT", "salt_")
    nested_exprs = (
        "map('k', id) AS tags",
        "array(map(id, 1)) AS deep",
        "parse_json('[1]') AS json",
    )
    df = spark.range(90).selectExpr(
        "id % 3 AS key", *(f"id AS {n}" for n in names), *nested_exprs
    )
    lookup_df = spark.range(2).selectExpr("id AS key", "id AS salts_")
    joined_df = skew.Lookup(lookup_df, ["key"]).join_to(df, "left")
    expected_df = df.join(lookup_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, nothing_fits, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(4000).selectExpr("if(id < 3900, 0, id) AS key", "id")
    joined_df = skew.Lookup(spark.range(4000).toDF("key"), ["key"]).join_to(df)
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "name",
    [
        "comparable_valuation",
        "filter_by_settings",
        "local_price_outliers",
        "scan_feed_files",
    ],
)
def test_queries_match_sql_without_broadcast_joins(
    spark, data_dirs, nothing_fits, name
):
    result_df = all_queries()[name](spark, data_dirs["odd"])
    assert_matches_sql(result_df, sql_statements()[name], data_dirs["odd"])


@pytest.mark.parametrize(
    "name",
    [
        "backfill_date_range",
        "resume_batch_loads",
        "stream_bargain_alerts",
        "stream_feed_load",
        "stream_price_changes",
        "stream_upsert_newest",
        "undo_load",
        "upsert_listings",
    ],
)
def test_loads_match_sql_when_table_has_many_files(spark, data_dirs, monkeypatch, name):
    monkeypatch.setattr(keys, "FEW_FILES", 0)
    result_df = all_queries()[name](spark, data_dirs["odd"])
    assert_matches_sql(result_df, sql_statements()[name], data_dirs["odd"])


@pytest.mark.parametrize(("limit", "left"), [(3, 1), (2, 50)])
def test_batch_prunes_table_only_within_broadcast_limit(
    spark, table, monkeypatch, limit, left
):
    monkeypatch.setattr(keys, "FEW_FILES", 0)
    monkeypatch.setattr(keys, "MAX_BROADCAST_IDS", limit)
    table.replace(listings(spark, *[{}] * 50))
    batch_df = listings(spark, {"id": "n0007"}, {"id": "n0007"}, {"id": "new"})
    assert table.read_for(batch_df).count() == left


def test_lookup_size_estimate_includes_rows_with_nulls(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 1000)
    wide_df = spark.range(2).selectExpr(
        "id", "repeat('x', 600) AS text", "string(null) AS gap"
    )
    skew.Lookup(wide_df, ["id"]).join_to(spark.range(9)).explain()
    assert "salt" in capsys.readouterr().out


@pytest.mark.parametrize("few_cuts", [0, 16])
@pytest.mark.parametrize("cuts", [[], [3], [2, 5], [0, 1, 4, 5], [1, 2, 3, 4, 5, 6, 7]])
def test_range_bucket_index_matches_bisect_left(spark, monkeypatch, cuts, few_cuts):
    monkeypatch.setattr(sequences, "_FEW_CUTS", few_cuts)
    result_df = spark.range(9).withColumn("part", range_bucket_index(F.col("id"), cuts))
    assert values(result_df, "id", "part") == [
        (value, bisect_left(cuts, value)) for value in range(9)
    ]


def test_with_previous_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32}
    )
    df = spark.range(1, 3001).selectExpr(
        "'hot' AS id", "id * id * id AS seq", "id AS value"
    )
    initial_df = make_df(spark, "id string, value bigint", [{"id": "hot", "value": 0}])
    result_df = with_previous(df, "value", "previous", initial_df)
    assert values(result_df, "value", "previous") == [(n + 1, n) for n in range(3000)]
    assert largest_partition_share(result_df.filter("previous >= 0")) < 0.2


def test_with_nearest_fills_across_range_buckets_of_hot_key(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32}
    )
    value_expr = "if(id IN (1000, 2000), id, NULL) AS value"
    df = spark.range(3000).selectExpr("'hot' AS id", "id AS seq", value_expr)
    result_df = with_nearest(df, ["value"])
    expected = [(seq, 1000 if seq < 2000 else 2000) for seq in range(3000)]
    assert values(result_df, "seq", "nearest_value") == expected
    assert largest_partition_share(result_df.filter("nearest_value > 0")) < 0.2


def brute_force_components(edges):
    neighbours, labels = defaultdict(set), {}
    for low, high in edges:
        neighbours[low].add(high)
        neighbours[high].add(low)
    for start in sorted(neighbours):
        frontier = {start} - labels.keys()
        while frontier:
            labels.update(dict.fromkeys(frontier, start))
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - labels.keys()
    return labels


@pytest.mark.parametrize("edges_per_task", [2, 1000])
def test_connected_components_match_brute_force(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(graphs, "MAX_EDGES_PER_TASK", edges_per_task)
    rng = random.Random(5)
    edges = {
        "ordered path": list(pairwise(range(-60, 60))),
        "shuffled path": list(pairwise(rng.sample(range(120), 120))),
        "star": [(leaf, 50) for leaf in range(50)],
        "random": [rng.sample(range(200), 2) for _ in range(120)],
        "single": [(1, 2)],
    }
    rows = [
        {"graph": name, "low": min(e), "high": max(e)}
        for name in edges
        for e in edges[name]
    ]
    components_df = graphs.connected_components(
        make_df(spark, "graph string, low bigint, high bigint", rows), ["graph"]
    )
    expected = [
        (name, *label)
        for name in edges
        for label in brute_force_components(edges[name]).items()
    ]
    assert_same_rows(
        components_df.select("graph", "node", "component").collect(), expected
    )


def test_compress_paths_resolves_long_chain_to_root(spark):
    chain_df = spark.range(1, 200).selectExpr("id AS node", "id - 1 AS target")
    roots_df = graphs.compress_paths(chain_df)
    assert values(roots_df, "node", "target") == [(node, 0) for node in range(1, 200)]


def brute_force_bands(stored_df):
    log_prices = defaultdict(list)
    for municipality, unit_price in values(stored_df, "municipality", UNIT_PRICE):
        if math.isfinite(unit_price):
            log_prices[municipality].append(math.log(unit_price))
    for municipality, remaining in log_prices.items():
        while True:
            mean, margin = fmean(remaining), 3 * pstdev(remaining)
            inliers = [x for x in remaining if abs(x - mean) <= margin + 1e-9]
            if inliers == remaining:
                break
            remaining = inliers
        yield municipality, len(log_prices[municipality]), len(inliers), math.exp(
            mean - margin
        ), math.exp(mean + margin)


@pytest.mark.parametrize("prices_per_task", [30, 100_000])
@pytest.mark.parametrize("data", ["medium", "odd"])
def test_clipped_bands_match_brute_force(
    spark, data_dirs, monkeypatch, data, prices_per_task
):
    monkeypatch.setattr(clipping, "MAX_PRICES_PER_TASK", prices_per_task)
    expected = brute_force_bands(dataset.stored_listings(spark, data_dirs[data]))
    assert_same_rows(clipped_price_bands(spark, data_dirs[data]).collect(), expected)


@pytest.mark.parametrize("prices_per_task", [1, 100])
def test_sigma_clipping_iterates_until_convergence(spark, monkeypatch, prices_per_task):
    monkeypatch.setattr(clipping, "MAX_PRICES_PER_TASK", prices_per_task)
    # Each outlier masks the next smaller one, so clipping repeats until only equal prices remain.
    outliers = [{UNIT_PRICE: 5000 * math.exp(100 / 4**step)} for step in range(12)]
    bands_df = clipping.compute_sigma_clipped_bands(
        listings(spark, *[{}] * 20, *outliers)
    )
    assert_same_rows(bands_df.collect(), [("Bern", 32, 20, 5000.0, 5000.0)])


def test_prefilter_keeps_one_row_per_key_per_arrow_batch(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    key_expr = "CASE id WHEN 150 THEN 'rare' WHEN 250 THEN NULL ELSE 'hot' END AS key"
    df = spark.range(300, numPartitions=1).selectExpr(key_expr, "nullif(id, 0) AS seq")
    assert values(keys.prefilter_first_per_key(df, ["key"], "seq"), "seq") == [
        1,
        100,
        150,
        200,
        250,
    ]


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_diff_repairs_matches_diff_of_raw_and_repaired_loads(
    spark, configure, batch_rows
):
    # Synthetic scrapes, most deliberately malformed. Each sequence of three is one id's history.
    variants = [
        {},
        {"raw_price": "600 000€", "municipality": "Aarau"},
        {"raw_price": "635,000€"},
        {"raw_price": "500\xa0000€"},
        {"raw_price": None},
        {"scraping_date": "31.12.2019"},
        {"property_type": " House"},
        {"property_type": "loft"},
        {"seq": None},
    ]
    histories = enumerate(product(variants, repeat=3))
    rows = (
        {**variant, "id": f"n{n}"} for n, history in histories for variant in history
    )
    raw_df = scrapes(spark, *rows).repartition(2).sortWithinPartitions(F.desc("seq"))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    input_dfs = (raw_df, repairs.repair_records(raw_df))
    expected = diff_listings(
        *(apply_business_filter(get_first_valid_scrapes(df)) for df in input_dfs)
    ).collect()
    assert {row.change for row in expected} == {"added", "changed", "removed"}
    assert_same_rows(repairs.diff_repairs(raw_df).collect(), expected)
