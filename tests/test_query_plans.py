"""Tests for physical plan properties that affect performance at scale but not query results."""

import random
import re

import pyarrow.parquet as pq
import pytest

from listing_lake.queries import all_queries
from listing_lake.sources import dataset
from tests.odd_data import make_arrow_table

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, data_dirs, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(name, mode="simple"):
        QUERIES[name](spark, data_dirs["small"]).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["validate_records", "field_errors", "feed_reconciliation", "feed_schema_drift"],
)
def test_json_line_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    ["convert_listings", "daily_load_counts", "first_valid_per_id", "time_on_market"],
)
def test_price_regex_is_evaluated_once_without_python_udf(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract(") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "feed_reconciliation",
        "misread_prices",
        "rejected_records",
        "repair_diff",
        "validate_records",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000


def test_business_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    pushed_filters, read_schema = (
        plan_of("stats_by_municipality").split("PushedFilters:")[1].split("ReadSchema:")
    )
    for predicate in (
        "GreaterThanOrEqual(price_per_square_meter,500.0)",
        "In(property_type, [apartment,house])",
        "GreaterThan(scraping_date,2020-03-05)",
    ):
        assert predicate in pushed_filters
    assert "living_area" not in read_schema and "id:" not in read_schema


def test_repair_diff_uses_one_scan_one_shuffle_and_no_join(plan_of):
    plan = plan_of("repair_diff")
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_repair_diff_prefilters_without_sorting_before_shuffle(plan_of):
    before_shuffle = plan_of("repair_diff").split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
    assert "MapInArrow" in before_shuffle


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    before_shuffle = plan_of("apartment_and_house_prices").split("Exchange")[-1]
    assert "partial_min_by" in before_shuffle


def test_top_n_per_group_applies_limit_before_shuffle(plan_of):
    before_shuffle = plan_of("cheapest_per_municipality").split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle


def test_top_municipalities_avoids_global_sort(plan_of):
    plan = plan_of("top_municipalities")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filter_by_settings_uses_equi_join(plan_of):
    plan = plan_of("filter_by_settings")
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (64, False)])
def test_feed_lines_are_repartitioned_only_when_row_groups_limit_parallelism(
    spark, tmp_path, monkeypatch, configure, capsys, row_groups, shuffled
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    rng = random.Random(2)
    rows = [{"line_id": n, "line_text": rng.randbytes(2**17).hex()} for n in range(128)]
    arrow_table = make_arrow_table(dataset.FEED_LINES_SCHEMA, rows)
    pq.write_table(
        arrow_table,
        tmp_path / "feed_lines.parquet",
        row_group_size=len(rows) // row_groups,
    )
    dataset.feed_lines(spark, str(tmp_path)).explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled
