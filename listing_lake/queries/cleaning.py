"""Queries that clean scraped records into listings, step by step and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.dates import calendar_date, normalize_date
from listing_lake.functions.prices import price_error_reason
from listing_lake.operators import accounting, completion, conversion
from listing_lake.operators.filters import after_cutoff
from listing_lake.schema import LISTING_COLUMNS, MEASURE_COLUMNS, SCRAPED_FIELDS
from listing_lake.sources import dataset


def convert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid scraped records to the seven-column listing schema."""
    listings_df = conversion.convert_records(dataset.raw_listings(spark, data_dir))
    return listings_df.select("seq", *LISTING_COLUMNS)


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed price, or the reason parsing failed."""
    status = F.coalesce(
        price_error_reason(F.col("raw_price"), F.col("price")), F.lit("ok")
    )
    priced_df = conversion.with_price(dataset.raw_listings(spark, data_dir))
    return priced_df.select("seq", "price", status.alias("status"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalised date string, parsed date and ``after_cutoff`` flag."""
    scraping_date = F.col("scraping_date")
    return (
        dataset.raw_listings(spark, data_dir)
        .withColumn("scraping_date", normalize_date(scraping_date))
        .select(
            "seq",
            scraping_date,
            calendar_date(scraping_date).alias("calendar_date"),
            after_cutoff().eqNullSafe(True).alias("after_cutoff"),
        )
    )


def priced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a parsable price, without validating other fields."""
    priced_df = conversion.with_price(dataset.raw_listings(spark, data_dir))
    return conversion.drop_unpriced(priced_df).select("seq", "id", "raw_price", "price")


def records_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a positive living area, without validating other fields."""
    return conversion.drop_bad_area(dataset.raw_listings(spark, data_dir, spread=False))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per square metre, rounded to cents, for records with a price and area."""
    records_df = conversion.drop_bad_area(dataset.raw_listings(spark, data_dir))
    listings_df = conversion.with_listing_columns(records_df)
    return conversion.drop_unpriced(listings_df).select("seq", *MEASURE_COLUMNS)


def positive_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a positive price, living area and unit price."""
    return conversion.keep_positive(dataset.staged_listings(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that fail validation, with their raw values and reject reason."""
    raw_fields = F.struct(*SCRAPED_FIELDS)
    records_df = dataset.raw_listings(spark, data_dir).withColumn(
        "delivered", raw_fields
    )
    rejected_df = conversion.rejected(conversion.label_records(records_df))
    return rejected_df.select("seq", "delivered.*", "reject_reason")


def first_valid_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the first valid record with occurrence and conflict counts."""
    listings_df = conversion.convert_records(dataset.raw_listings(spark, data_dir))
    return accounting.deduplicate_with_counts(listings_df)


def complete_partial_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records missing an area, type or municipality, filled from others with the same id."""
    return completion.fill_missing_fields(
        dataset.raw_listings(spark, data_dir, spread=False)
    )
