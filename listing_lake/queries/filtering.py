"""Queries that apply the business filter or its three predicates, and report on excluded rows."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators import accounting, filters
from listing_lake.operators.conversion import convert_records
from listing_lake.sources import dataset


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings that pass all business filter predicates."""
    return filters.apply_business_filter(dataset.stored_listings(spark, data_dir))


def filter_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings with a unit price within the price band."""
    return dataset.stored_listings(spark, data_dir).filter(filters.in_band())


def filter_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings with an allowed property type."""
    return dataset.stored_listings(spark, data_dir).filter(filters.type_allowed())


def filter_after_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings scraped after the cutoff date."""
    return dataset.stored_listings(spark, data_dir).filter(filters.after_cutoff())


def filter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored listings for each combination of filter predicate results."""
    return filters.compute_filter_breakdown(dataset.stored_listings(spark, data_dir))


def filter_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored listings that would pass each named filter configuration."""
    return filters.compare_settings(
        dataset.stored_listings(spark, data_dir),
        dataset.filter_settings(spark, data_dir),
    )


def shadowed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings excluded because their first scrape fails the filter though a later one passes."""
    return accounting.find_shadowed_listings(
        convert_records(dataset.raw_listings(spark, data_dir))
    )
