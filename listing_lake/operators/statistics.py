"""Grouped listing statistics. All means are unweighted, so each listing counts equally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.numbers import round_mean_deterministically
from listing_lake.schema import UNIT_PRICE
from listing_lake.settings import TOP_MUNICIPALITIES

PRICE_MEASURES = (
    "avg_price",
    "avg_area",
    "avg_price_per_sqm",
    "min_price_per_sqm",
    "max_price_per_sqm",
)


def aggregate_by_type(listings: DataFrame) -> DataFrame:
    """Compute the count and ``PRICE_MEASURES`` per property type, rounded to two decimals."""
    unrounded = listings.groupBy("property_type").agg(*_price_aggregates())
    return unrounded.withColumns(
        {name: round_mean_deterministically(F.col(name)) for name in PRICE_MEASURES}
    )


def aggregate_by_municipality(listings: DataFrame) -> DataFrame:
    """Compute the count, rounded mean unit price and min/max date string per municipality."""
    return listings.groupBy("municipality").agg(
        F.count("*").alias("count"),
        round_mean_deterministically(F.avg(UNIT_PRICE)).alias("avg_price_per_sqm"),
        F.min("scraping_date").alias("earliest_date"),
        F.max("scraping_date").alias("latest_date"),
    )


def date_range() -> Column:
    """Format a municipality's date range as ``<earliest> to <latest>``."""
    return F.concat_ws(" to ", "earliest_date", "latest_date").alias("date_range")


def sort_by_count_desc(group_stats: DataFrame, name_col: str) -> DataFrame:
    """Sort groups by descending count, breaking ties by ``name_col``."""
    return group_stats.orderBy(F.desc("count"), name_col)


def get_top_municipalities(
    listings: DataFrame, top_n: int = TOP_MUNICIPALITIES
) -> DataFrame:
    """Return the ``top_n`` municipalities by listing count, with a 1-based ``position``."""
    top_municipalities = sort_by_count_desc(
        aggregate_by_municipality(listings), "municipality"
    ).limit(top_n)
    position = F.row_number().over(Window.orderBy(F.desc("count"), "municipality"))
    return top_municipalities.select(
        "municipality",
        position.alias("position"),
        "count",
        "avg_price_per_sqm",
        date_range(),
    )


def aggregate_with_subtotals(listings: DataFrame) -> DataFrame:
    """Compute unrounded measures by municipality and type, with subtotals and a grand total."""
    levels = F.lit(["both", "municipality", "type", "total"])
    return (
        listings.cube("municipality", "property_type")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            *_price_aggregates()
        )
        .select("level", "municipality", "property_type", "count", *PRICE_MEASURES)
    )


def compute_control_totals(listings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, total price and id range per group to detect missing or duplicate rows."""
    return listings.groupBy(*keys).agg(
        F.count("*").alias("listings"),
        F.sum("price").alias("total_price"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def _price_aggregates() -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.avg("price").alias("avg_price"),
        F.avg("living_area").alias("avg_area"),
        F.avg(UNIT_PRICE).alias("avg_price_per_sqm"),
        F.min(UNIT_PRICE).alias("min_price_per_sqm"),
        F.max(UNIT_PRICE).alias("max_price_per_sqm"),
    ]
