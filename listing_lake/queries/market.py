"""Queries for local price distributions, trends and valuations of the stored listings."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators import clipping, distribution, relistings, trends, valuation
from listing_lake.operators.conversion import filter_valid_dates
from listing_lake.queries.filtering import filter_listings
from listing_lake.sources import dataset


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean unit price per municipality and type, with MoM and YoY ratios."""
    return trends.compute_monthly_trend(
        filter_valid_dates(filter_listings(spark, data_dir))
    )


def rolling_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count and mean unit price per municipality over a trailing 90-day window."""
    return trends.compute_rolling_unit_price(
        filter_valid_dates(filter_listings(spark, data_dir))
    )


def unit_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles per municipality and type, more robust to outliers than means."""
    return distribution.compute_quartiles(filter_listings(spark, data_dir))


def unit_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of unfiltered unit prices per type, to help tune the price band."""
    return distribution.compute_histogram(dataset.stored_listings(spark, data_dir))


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose unit price is an outlier for their municipality and type."""
    return distribution.find_local_outliers(dataset.stored_listings(spark, data_dir))


def clipped_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a plausible unit price band per municipality by sigma clipping outliers."""
    return clipping.compute_sigma_clipped_bands(
        dataset.stored_listings(spark, data_dir)
    )


def cheapest_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five filtered listings with the lowest unit price per municipality and type."""
    return distribution.cheapest(filter_listings(spark, data_dir))


def comparable_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each filtered listing against comparable listings from the preceding year."""
    return valuation.value_from_comparables(
        filter_valid_dates(filter_listings(spark, data_dir))
    )


def relisting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster filtered listings that represent the same property under different ids."""
    return relistings.cluster_relistings(
        filter_valid_dates(filter_listings(spark, data_dir))
    )
