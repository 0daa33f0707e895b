"""Queries that ingest and validate the scraper's JSON Lines feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators import accounting, decoding, deliveries
from listing_lake.plans import ingest
from listing_lake.schema import LISTING_SCHEMA, SCRAPED_FIELDS
from listing_lake.sources import dataset
from listing_lake.sources.feed_files import stream_feed
from listing_lake.sources.table import Table
from listing_lake.streaming.archive import start_archive
from listing_lake.workspace import scratch_folder


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed columns with file name and line number, skipping malformed lines."""
    with dataset.restored_feed(spark, data_dir) as feed:
        return ingest.scan_feed(spark, feed).records


def malformed_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed lines (not a single JSON object) per file."""
    decoded = decoding.decode_lines(dataset.feed_lines(spark, data_dir))
    return decoded.groupBy("file_name").agg(
        F.count("*").alias("lines_read"),
        F.count_if(~F.col("well_formed")).alias("lines_skipped"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with all six fields correctly typed, decoded but otherwise unchanged."""
    records = decoding.validate_lines(dataset.feed_lines(spark, data_dir))
    return records.select("line_id", *SCRAPED_FIELDS)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantine tables, and return the quarantined rows."""
    valid_table = Table(spark, scratch_folder(spark, "valid-lines"), LISTING_SCHEMA)
    quarantine_table = ingest.get_quarantine_table(valid_table)
    with dataset.restored_feed(spark, data_dir) as feed:
        ingest.split_feed(feed, valid_table, quarantine_table)
    return quarantine_table.read()


def field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field validation errors per line; the quarantine records only the first."""
    errors = decoding.field_errors(dataset.feed_lines(spark, data_dir))
    return errors.select("line_id", "field", "found")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by outcome: rejected, duplicate, filtered out or kept."""
    labelled = decoding.label_lines(dataset.feed_lines(spark, data_dir))
    return accounting.count_line_outcomes(labelled, "line_id")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types observed in the feed, and the files they appear in."""
    return decoding.profile_json_schema(dataset.feed_lines(spark, data_dir))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines already seen in earlier files, to detect duplicate deliveries."""
    return deliveries.redelivered_lines(
        dataset.feed_lines(spark, data_dir, spread=False)
    )


def archive_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed to a new data directory and return its raw scrapes with sequence numbers."""
    archive_dir = scratch_folder(spark, "archive")
    with dataset.restored_feed(spark, data_dir) as feed:
        start_archive(stream_feed(spark, feed), archive_dir).awaitTermination()
    return dataset.raw_listings(spark, archive_dir, spread=False).drop("feed_date")
