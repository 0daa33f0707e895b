"""Queries that run a full refresh of the listing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.columns import explode_metrics
from listing_lake.operators.changes import diff_listings
from listing_lake.operators.conversion import get_first_valid_scrapes
from listing_lake.operators.statistics import compute_control_totals
from listing_lake.plans import refresh
from listing_lake.sources import dataset
from listing_lake.sources.listing_table import ListingTable
from listing_lake.workspace import scratch_folder


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the feed, and return its counts and statistics as one flat table."""
    with dataset.restored_feed(spark, data_dir) as feed:
        result = refresh.run_refresh(spark, feed, scratch_folder(spark, "listings"))
    counts = {
        "total_records": result.total_records,
        "filtered_count": result.filtered_count,
    }
    run_metrics = spark.range(1, numPartitions=1).select(
        F.lit("run"), explode_metrics(counts)
    )
    section_labels = {
        "property_type_stats": "type",
        "top_municipalities": "municipality",
    }
    report = result.report.replace(section_labels, subset="section")
    return run_metrics.toDF("section", "name", "count").unionByName(
        report, allowMissingColumns=True
    )


def refresh_filtered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored listings with the feed's filtered listings, and return the table."""
    table = dataset.copy_stored_listings(spark, data_dir)
    with dataset.restored_feed(spark, data_dir) as feed:
        refresh.stage_refresh(feed, table).publish()
    return table.read()


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh that fails before publishing, then rerun it.

    Returns the control totals visible to a new reader of the table after each attempt.
    """
    location = dataset.copy_stored_listings(spark, data_dir).location

    def read_control_totals(phase: str) -> DataFrame:
        listings = (
            ListingTable(spark, location).read().withColumn("phase", F.lit(phase))
        )
        return compute_control_totals(listings, "phase", "property_type")

    with dataset.restored_feed(spark, data_dir) as feed:
        refresh.stage_refresh(feed, ListingTable(spark, location))
        interrupted_totals = read_control_totals("stopped")
        refresh.stage_refresh(feed, ListingTable(spark, location)).publish()
    return interrupted_totals.union(read_control_totals("restarted"))


def scheduled_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one scheduled refresh per feed file, and return the run log."""
    table = ListingTable(spark, scratch_folder(spark, "listings"))
    with dataset.restored_feed(spark, data_dir) as feed:
        refresh.refresh_per_file(feed, table)
    return refresh.get_run_log_table(table).read()


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed files into a new table without the business filter, and return the table."""
    table = ListingTable(spark, scratch_folder(spark, "listings"))
    with dataset.restored_feed(spark, data_dir) as feed:
        refresh.load_unfiltered(feed, table)
    return table.read()


def reload_from_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored listings with each id's first valid scrape, and return the table."""
    table = dataset.copy_stored_listings(spark, data_dir)
    table.replace(get_first_valid_scrapes(dataset.raw_listings(spark, data_dir)))
    return table.read()


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what ``reload_from_scrapes`` would add, remove and change, as a dry run."""
    reloaded = get_first_valid_scrapes(dataset.raw_listings(spark, data_dir))
    return diff_listings(dataset.stored_listings(spark, data_dir), reloaded)
