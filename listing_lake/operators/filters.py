"""The business filter: a band of unit prices, a list of property types and a cutoff date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.skew import Lookup
from listing_lake.schema import UNIT_PRICE
from listing_lake.settings import DEFAULT_FILTER, FilterSettings


def in_band(
    settings: FilterSettings = DEFAULT_FILTER, column: str = UNIT_PRICE
) -> Column:
    """Return a predicate for unit prices within the configured band (inclusive)."""
    return F.col(column).between(settings.min_price_per_sqm, settings.max_price_per_sqm)


def type_allowed(settings: FilterSettings = DEFAULT_FILTER) -> Column:
    """Return a predicate for property types that exactly match an allowed type."""
    return F.col("property_type").isin(list(settings.valid_property_types))


def after_cutoff(settings: FilterSettings = DEFAULT_FILTER) -> Column:
    """Return a predicate for scraping dates after the cutoff.

    The comparison is lexicographic, so ``unknown`` also passes.
    """
    return F.col("scraping_date") > settings.min_date


def passes_filter(settings: FilterSettings = DEFAULT_FILTER) -> Column:
    """Return a predicate for listings that meet all three filter conditions."""
    return in_band(settings) & type_allowed(settings) & after_cutoff(settings)


def apply_business_filter(
    listings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Return the listings that pass the business filter."""
    return listings.filter(passes_filter(settings))


def compute_filter_breakdown(
    listings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Return the listing count and share for each pass/fail combination of filter conditions."""
    combinations = listings.groupBy(
        in_band(settings).alias("in_band"),
        type_allowed(settings).alias("type_allowed"),
        after_cutoff(settings).alias("after_cutoff"),
    ).agg(F.count("*").alias("listings"))
    window = (
        Window.partitionBy()
    )  # Unpartitioned, but holds only the pass/fail combinations.
    return combinations.withColumn(
        "share", F.col("listings") / F.sum("listings").over(window)
    )


def compare_settings(listings: DataFrame, settings: DataFrame) -> DataFrame:
    """Summarise the listings that pass each named row of filter settings, in a single scan.

    Each listing joins only to settings that allow its type, and is aggregated in the same task.
    """
    settings_by_type = settings.withColumn(
        "property_type", F.explode(F.array_distinct("valid_property_types"))
    ).drop("valid_property_types")
    filtered = (
        Lookup(settings_by_type, ["property_type"])
        .join_to(listings)
        .filter(
            F.col(UNIT_PRICE).between(
                F.col("min_price_per_sqm"), F.col("max_price_per_sqm")
            )
        )
        .filter(F.col("scraping_date") > F.col("min_date"))
    )
    totals = (
        filtered.groupBy("setting_name", "municipality")
        .agg(F.count("*").alias("listings"), F.sum(UNIT_PRICE).alias("unit_price_sum"))
        .groupBy("setting_name")
        .agg(
            F.sum("listings").alias("filtered_count"),
            F.count("*").alias("municipalities"),
            (F.sum("unit_price_sum") / F.sum("listings")).alias("avg_price_per_sqm"),
        )
    )
    return (
        settings.select("setting_name")
        .join(totals, "setting_name", "left")
        .fillna(0, ["filtered_count", "municipalities"])
    )
