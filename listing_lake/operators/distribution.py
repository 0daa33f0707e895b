"""Unit-price distributions: histograms, quartiles, outliers and the cheapest listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.numbers import is_positive_finite
from listing_lake.operators.filters import in_band
from listing_lake.operators.keys import top_per_group
from listing_lake.operators.quantiles import interpolated_quantiles, values_at_ranks
from listing_lake.operators.skew import Lookup
from listing_lake.schema import MARKET_KEYS, MEASURE_COLUMNS, UNIT_PRICE
from listing_lake.settings import DEFAULT_FILTER, FilterSettings

# Floating-point tolerance, so that a price exactly on a Tukey fence is not flagged.
_FENCE_MARGIN = 0.001


def compute_histogram(
    listings: DataFrame, width: int = 500, last_bucket: int = 30_000
) -> DataFrame:
    """Count listings by property type and unit-price bucket, with the cumulative share per type."""
    capped = F.least(UNIT_PRICE, F.lit(last_bucket))
    window = Window.partitionBy("property_type")
    share = F.sum("listings").over(window.orderBy("bucket_from")) / F.sum(
        "listings"
    ).over(window)
    return (
        listings.withColumn("bucket_from", (capped - capped % width).cast("int"))
        .groupBy("property_type", "bucket_from")
        .agg(F.count("*").alias("listings"))
        .withColumn("cumulative_share", share)
    )


def compute_quartiles(listings: DataFrame) -> DataFrame:
    """Compute the exact unit-price median and quartiles per municipality and property type."""
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = interpolated_quantiles(listings, MARKET_KEYS, UNIT_PRICE, probabilities)
    return quartiles.withColumnRenamed("n", "listings")


def find_local_outliers(
    listings: DataFrame,
    min_listings: int = 8,
    iqr_multiplier: float = 1.5,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Return listings outside Tukey's fences for their municipality and property type.

    The fences lie ``iqr_multiplier`` interquartile ranges outside the quartiles. Groups with fewer
    than ``min_listings`` are skipped because the sample is too small.
    """
    unit_price, n, q1, q3 = map(F.col, (UNIT_PRICE, "n", "q1", "q3"))
    valid_df = listings.filter(is_positive_finite(unit_price))
    ranks = {"q1": F.ceil(n / 4), "q3": F.ceil(n * 3 / 4)}
    quartiles = values_at_ranks(valid_df, MARKET_KEYS, UNIT_PRICE, ranks).filter(
        n >= min_listings
    )
    fence_offset = (q3 - q1) * iqr_multiplier
    side = F.when(unit_price < q1 - fence_offset - _FENCE_MARGIN, "low").when(
        unit_price > q3 + fence_offset + _FENCE_MARGIN, "high"
    )
    return (
        Lookup(quartiles, MARKET_KEYS)
        .join_to(valid_df)
        .select("id", *MARKET_KEYS, UNIT_PRICE, q1, q3, side.alias("side"))
        .filter(F.isnotnull("side"))
        .withColumn("in_band", in_band(settings))
    )


def cheapest(listings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the cheapest listings by unit price per municipality and type, breaking ties by id."""
    top = top_per_group(listings, MARKET_KEYS, [UNIT_PRICE, "id"], limit)
    return top.select(*MARKET_KEYS, "position", "id", *MEASURE_COLUMNS)
