"""Maintenance jobs that filter, cluster or partition an existing table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.dates import calendar_date
from listing_lake.operators.filters import apply_business_filter
from listing_lake.schema import LISTING_SCHEMA
from listing_lake.settings import DEFAULT_FILTER, FilterSettings
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Table

logger = logging.getLogger(__name__)


def filter_in_place(
    table: ListingTable, settings: FilterSettings = DEFAULT_FILTER
) -> int:
    """Apply the business filter to a table in place and return the number of rows retained."""
    retained_count = table.replace(apply_business_filter(table.read(), settings)).count
    logger.info("Kept %d listings in %s", retained_count, table.location)
    return retained_count


def cluster_by_date(table: ListingTable) -> None:
    """Rewrite a table so that each file holds a narrow range of scraping dates.

    A refresh spreads every date across all files. Clustering lets date filters and backfills skip
    most files. Including the id in the range key lets a very large day span several files.
    """
    cluster_columns = ("scraping_date", "id")
    table.replace(
        table.read()
        .repartitionByRange(*cluster_columns)
        .sortWithinPartitions(*cluster_columns)
    )


def get_monthly_table(spark: SparkSession, location: str) -> Table:
    """Return a listings table partitioned by ``month`` to allow partition pruning."""
    return Table(spark, location, f"{LISTING_SCHEMA}, month string")


def write_by_month(listings_df: DataFrame, table: Table) -> None:
    """Overwrite a table from ``get_monthly_table``. Invalid dates go to the ``undated`` partition."""
    scraping_date = F.col("scraping_date")
    month = F.when(F.isnull(calendar_date(scraping_date)), "undated").otherwise(
        F.substring(scraping_date, 1, 7)
    )
    staged = table.stage(listings_df.withColumn("month", month), partition_by=["month"])
    table.publish_replace(staged.path)
