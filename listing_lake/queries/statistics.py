"""Record counts and aggregate statistics."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators import accounting, municipalities, report, statistics
from listing_lake.operators.conversion import get_first_valid_scrapes, label_records
from listing_lake.operators.filters import apply_business_filter
from listing_lake.sources import dataset
from listing_lake.workspace import scratch_folder


def apartment_and_house_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute apartment and house prices per square metre from raw scrapes."""
    published_df = apply_business_filter(
        get_first_valid_scrapes(dataset.raw_listings(spark, data_dir))
    )
    return statistics.aggregate_by_type(published_df)


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten municipalities by published listing count from raw scrapes."""
    published_df = apply_business_filter(
        get_first_valid_scrapes(dataset.raw_listings(spark, data_dir))
    )
    return statistics.get_top_municipalities(published_df)


def stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and area of all stored listings by property type, highest count first."""
    type_stats_df = statistics.aggregate_by_type(
        dataset.stored_listings(spark, data_dir)
    )
    return statistics.sort_by_count_desc(type_stats_df, "property_type")


def stats_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean unit price and date range of filtered listings per municipality."""
    return statistics.aggregate_by_municipality(
        apply_business_filter(dataset.stored_listings(spark, data_dir))
    )


def stats_by_canonical_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stats_by_municipality``, but map the feed's spelling variants to canonical names."""
    canonical_names_df = municipalities.build_canonical_names(
        dataset.raw_listings(spark, data_dir, spread=False)
    )
    filtered_df = apply_business_filter(dataset.stored_listings(spark, data_dir))
    return statistics.aggregate_by_municipality(
        municipalities.with_canonical_names(filtered_df, canonical_names_df)
    )


def municipality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's scraping date range for each municipality."""
    municipality_stats_df = statistics.aggregate_by_municipality(
        dataset.stored_listings(spark, data_dir)
    )
    return municipality_stats_df.select("municipality", statistics.date_range())


def stats_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate filtered listings by municipality and type, with subtotals and a grand total."""
    return statistics.aggregate_with_subtotals(
        apply_business_filter(dataset.stored_listings(spark, data_dir))
    )


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored table's report as a single JSON document and return one row per metric."""
    document_df = report.to_document(
        report.build_report(dataset.stored_listings(spark, data_dir))
    )
    path = scratch_folder(spark, "report")
    document_df.write.json(path)
    return report.flatten_document(spark.read.schema(document_df.schema).json(path))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw scrapes and how many of them a refresh would accept, load and retain."""
    return accounting.compute_run_counts(
        label_records(dataset.raw_listings(spark, data_dir)), "seq"
    )


def daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received, valid, newly loaded, retained and total table row counts per feed date."""
    return accounting.compute_daily_counts(
        label_records(dataset.raw_listings(spark, data_dir))
    )
