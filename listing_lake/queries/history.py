"""Queries over each listing's full scrape history, rather than only its first scrape."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators import history, supply
from listing_lake.operators.conversion import get_dated_scrapes
from listing_lake.sources import dataset
from listing_lake.sources.table import Table
from listing_lake.workspace import scratch_folder


def latest_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scrape of each listing."""
    return history.get_latest_state(
        get_dated_scrapes(dataset.raw_listings(spark, data_dir))
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's asking price history to an SCD Type 2 table, and return the table."""
    versions = history.build_price_history(
        get_dated_scrapes(dataset.raw_listings(spark, data_dir))
    )
    table = Table(
        spark, scratch_folder(spark, "price-history"), versions.schema.toDDL()
    )
    table.replace(versions)
    return table.read()


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly asking price cuts and increases, a leading indicator of market shifts."""
    versions = history.build_price_history(
        get_dated_scrapes(dataset.raw_listings(spark, data_dir))
    )
    return history.compute_monthly_revisions(versions)


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's scrapes, returning duration and first and last price per session."""
    return history.sessionize_scrapes(
        get_dated_scrapes(dataset.raw_listings(spark, data_dir))
    )


def listings_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inventory: counts of new, delisted and active listings."""
    return supply.compute_daily_inventory(time_on_market(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves by start year, treating open sessions as censored."""
    return supply.compute_survival_curves(time_on_market(spark, data_dir))
