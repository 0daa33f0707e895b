"""Tests comparing each query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from listing_lake.queries import all_queries
from tests.comparison import assert_matches_sql, assert_same_rows, sql_statements

QUERIES = all_queries()
STATEMENTS = sql_statements()


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dirs, name, data):
    result_df = QUERIES[name](spark, data_dirs[data])
    assert_matches_sql(result_df, STATEMENTS[name], data_dirs[data])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_runs_on_empty_tables(spark, data_dirs, name):
    neutral_slopes = [
        ("slope", feature, 1.0, 0) for feature in ("ln_area", "house", "years")
    ]
    expected = neutral_slopes if name == "fit_price_model" else []
    assert_same_rows(QUERIES[name](spark, data_dirs["empty"]).collect(), expected)
