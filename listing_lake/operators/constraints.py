"""Constraint checks for the listing table, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import any_null
from listing_lake.functions.numbers import is_positive
from listing_lake.schema import LISTING_COLUMNS, MEASURE_COLUMNS


class ConstraintError(ValueError):
    """Raised when data violates the target table's schema or constraints."""


def require_columns(
    df: DataFrame, required: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ConstraintError`` naming any missing required columns."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise ConstraintError(f"the load lacks these columns: {', '.join(missing)}")
    return df


def enforce_constraints(listings: DataFrame) -> int:
    """Return the listing count, or raise ``ConstraintError`` on duplicate ids or null values.

    On Parquet this reads little more than the id column, because the null check is pushed down
    to the file statistics.
    """
    ids = listings.select("id", F.lit(False).alias("incomplete"))
    nulls = listings.filter(any_null(LISTING_COLUMNS)).select(
        "id", F.lit(True).alias("incomplete")
    )
    is_incomplete = F.col("incomplete")
    counts = (
        ids.union(nulls)
        .agg(
            F.count_if(~is_incomplete & F.isnotnull("id")).alias("ids"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(is_incomplete).alias("incomplete"),
        )
        .first()
    )
    duplicates = counts.ids - counts.distinct_ids
    if duplicates or counts.incomplete:
        raise ConstraintError(
            f"{duplicates} repeated ids and {counts.incomplete} rows with nulls"
        )
    return counts.ids


def build_constraint_report(listings: DataFrame) -> DataFrame:
    """Return the violation count for each rule and column."""
    row_rules = [
        *(
            _rule_result("not_null", name, F.count_if(F.isnull(name)))
            for name in LISTING_COLUMNS
        ),
        *(
            _rule_result("positive", name, F.count_if(~is_positive(F.col(name))))
            for name in MEASURE_COLUMNS
        ),
    ]
    # Aggregate uniqueness separately so that the one large shuffle carries only the id column.
    key_rules = [_rule_result("unique", "id", F.count("id") - F.count_distinct("id"))]
    row_results, key_results = (
        listings.agg(F.array(*rules).alias("rules")) for rules in (row_rules, key_rules)
    )
    return (
        row_results.union(key_results)
        .select(F.inline("rules"))
        .withColumn("passed", F.col("violations") == 0)
    )


def _rule_result(rule: str, column: str, violations: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.count("*").alias("rows_checked"),
        violations.alias("violations"),
    )
