"""Data quality reports that identify and quantify issues in the source data."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators import deliveries, municipalities, profiling, repairs
from listing_lake.operators.conversion import convert_records
from listing_lake.sources import dataset


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six scraped fields: null, empty and distinct counts, max length and mode."""
    return profiling.profile_fields(dataset.raw_listings(spark, data_dir))


def price_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw prices by pattern, to find formats that are rejected or silently misparsed."""
    return profiling.profile_price_formats(dataset.raw_listings(spark, data_dir))


def misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrapes whose parsed price is too low because the parser does not handle separators."""
    return repairs.misread_prices(dataset.raw_listings(spark, data_dir))


def misread_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrapes with nonstandard date formats, which are compared to the cutoff as strings."""
    return repairs.misread_dates(dataset.raw_listings(spark, data_dir, spread=False))


def repair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the published table against the result of repairing misparsed fields."""
    return repairs.diff_repairs(dataset.raw_listings(spark, data_dir))


def unit_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the unit price distribution, to detect scraper errors."""
    return deliveries.unit_price_drift(
        convert_records(dataset.raw_listings(spark, data_dir))
    )


def delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records delivered per calendar day, flagging outages and volume spikes."""
    return deliveries.compute_delivery_volumes(
        dataset.raw_listings(spark, data_dir, spread=False)
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery lag per month, to size the lookback window for loads."""
    return deliveries.compute_delivery_lags(
        dataset.raw_listings(spark, data_dir, spread=False)
    )


def sample_rejects_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of rejects, stratified by reason, for manual review."""
    return profiling.sample_rejects(dataset.raw_listings(spark, data_dir))


def audit_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose unit price is inconsistent with their price and area."""
    return profiling.find_unit_price_mismatches(
        dataset.staged_listings(spark, data_dir)
    )


def canonical_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each municipality's spelling variants to a canonical name so they aggregate together."""
    return municipalities.build_canonical_names(
        dataset.raw_listings(spark, data_dir, spread=False)
    )
