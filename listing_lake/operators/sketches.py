"""Approximate aggregations using fixed-size sketches, with one scan and no row-level shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.dates import format_month_index, month_index
from listing_lake.schema import UNIT_PRICE

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error below 1%.
_HLL_REGISTER_BITS = 14
# The count error of a frequent-items sketch is at most this factor * row count / capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def build_monthly_id_sketches(records: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of non-null ids for each feed month."""
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_REGISTER_BITS)
    return (
        records.filter(F.isnotnull("id"))
        .groupBy(month_index(F.col("feed_date")).alias("month"))
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .withColumn("month", format_month_index(F.col("month")))
    )


def estimate_distinct_ids(monthly_sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct id counts per month, per year and overall (``all``)."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids"),
        )
    )


def estimate_unit_price_percentiles(
    listings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate unit price percentiles per type, to a relative rank error of about ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        listings.groupBy("property_type")
        .agg(
            F.count("*").alias("row_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx(UNIT_PRICE, probabilities, round(1 / rank_error)).alias(
                "price_per_sqm"
            ),
        )
        .select(
            "property_type",
            "row_count",
            F.inline(F.arrays_zip("percentile", "price_per_sqm")),
        )
        .select("property_type", "percentile", "row_count", "price_per_sqm")
    )


def estimate_frequent_values(
    records: DataFrame,
    fields: Sequence[str],
    min_support: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find values whose frequency among a text field's non-null rows is at least ``min_support``.

    Counts are accurate to within ``max_error`` times the row count, so the result may include false
    positives with a frequency as low as ``min_support - 2 * max_error``.
    """
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(1 / (min_support - 2 * max_error))
    return (
        records.unpivot([], list(fields), "field", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field")
        .agg(
            F.count("*").alias("field_rows"),
            F.expr(f"approx_top_k(value, {top_k}, {capacity})").alias("top"),
        )
        .select(
            "field", F.inline("top").alias("value", "estimated_count"), "field_rows"
        )
        .filter(
            F.col("estimated_count") >= F.col("field_rows") * (min_support - max_error)
        )
    )
