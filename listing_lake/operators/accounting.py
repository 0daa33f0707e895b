"""Reconciliation counts for input records: rejected, duplicate, filtered out or kept.

Deduplication keeps the first valid record per id and runs before the business filter. A first
record that fails the filter therefore shadows later records that would pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.filters import (
    after_cutoff,
    in_band,
    passes_filter,
    type_allowed,
)
from listing_lake.schema import LISTING_VALUE_COLUMNS
from listing_lake.settings import DEFAULT_FILTER, FilterSettings


def compute_run_counts(
    labelled_df: DataFrame,
    order_by: Column | str,
    *run_cols: str,
    settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Compute full-refresh counts, treating each ``run_cols`` group as an independent run.

    ``rows_received`` counts all rows, ``total_records`` the valid ones, ``loaded_count`` their
    distinct ids, and ``filtered_count`` the ids whose first valid row passes the filter.
    """
    id_stats = labelled_df.groupBy(*run_cols, _valid_id()).agg(
        F.count("*").alias("rows"),
        F.min_by(passes_filter(settings), order_by).alias("kept"),
    )
    is_valid = F.isnotnull("id")
    return id_stats.groupBy(*run_cols).agg(
        _sum_or_zero(F.col("rows")).alias("rows_received"),
        _sum_or_zero(F.when(is_valid, F.col("rows"))).alias("total_records"),
        F.count("id").alias("loaded_count"),
        F.count_if(is_valid & F.col("kept")).alias("filtered_count"),
    )


def compute_daily_counts(
    labelled_df: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Compute run counts and cumulative table size per feed date, assuming incremental loads."""
    is_loaded = F.col("loaded")
    daily_counts = (
        _count_occurrences(labelled_df, "feed_date", "seq", settings)
        .groupBy("feed_date")
        .agg(
            F.sum("rows").alias("rows_received"),
            _sum_or_zero(F.when(F.isnotnull("id"), F.col("rows"))).alias(
                "total_records"
            ),
            F.count_if(is_loaded).alias("loaded_count"),
            F.count_if(is_loaded & F.col("kept")).alias("filtered_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("feed_date")
    return daily_counts.withColumn(
        "table_rows", F.sum("filtered_count").over(cumulative_window)
    )


def count_line_outcomes(
    labelled_df: DataFrame,
    line_order: Column | str,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Count lines per file and outcome.

    The outcome is ``kept``, ``filtered_out``, ``duplicate_id`` or the reject reason.
    """
    loaded_count = F.col("loaded").cast("bigint")
    loaded_outcome = F.when(F.col("kept"), "kept").otherwise("filtered_out")
    skipped_outcome = F.coalesce("reject_reason", F.lit("duplicate_id"))
    outcomes = F.stack(
        F.lit(2),
        loaded_outcome,
        loaded_count,
        skipped_outcome,
        F.col("rows") - loaded_count,
    )
    return (
        _count_occurrences(labelled_df, "file_name", line_order, settings)
        .select("file_name", outcomes.alias("outcome", "lines"))
        .filter(F.col("lines") > 0)
        .groupBy("file_name", "outcome")
        .agg(F.sum("lines").alias("line_count"))
    )


def deduplicate_with_counts(listings: DataFrame) -> DataFrame:
    """Return the first listing per id by ``seq``, with occurrence and conflict counts.

    A row conflicts with the first if any value column other than the scraping date differs.
    """
    compare_cols = [
        column for column in LISTING_VALUE_COLUMNS if column != "scraping_date"
    ]
    variants = listings.groupBy("id", *compare_cols).agg(
        F.min_by("scraping_date", "seq").alias("scraping_date"),
        F.min("seq").alias("seq"),
        F.count("*").alias("copies"),
    )
    return (
        variants.groupBy("id")
        .agg(
            F.min_by(F.struct(*LISTING_VALUE_COLUMNS, "seq"), "seq").alias("first"),
            F.sum("copies").alias("times_seen"),
            (F.sum("copies") - F.min_by("copies", "seq")).alias("conflicting_rows"),
        )
        .select("id", "first.*", "times_seen", "conflicting_rows")
    )


def find_shadowed_listings(
    listings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Return the ids whose first listing by ``seq`` fails the filter while a later one passes."""
    passing_seq = F.when(passes_filter(settings), F.col("seq"))
    id_stats = listings.groupBy("id").agg(
        F.min("seq").alias("first_seq"),
        F.when(~F.min_by(in_band(settings), "seq"), "price_band")
        .when(~F.min_by(type_allowed(settings), "seq"), "property_type")
        .when(~F.min_by(after_cutoff(settings), "seq"), "date")
        .alias("failed_filter"),
        F.min(passing_seq).alias("passing_seq"),
        F.count(passing_seq).alias("passing_rows"),
    )
    return id_stats.filter(F.col("passing_seq") > F.col("first_seq"))


def _count_occurrences(
    labelled_df: DataFrame,
    period_col: str,
    order_by: Column | str,
    settings: FilterSettings,
) -> DataFrame:
    """Count ``rows`` per period for each valid id and each reject reason.

    ``kept`` flags groups whose first row passes the filter, and ``loaded`` flags the id's first
    period. Aggregating first limits each id's window to one row per period, even for hot keys.
    """
    is_first = F.row_number().over(Window.partitionBy("id").orderBy(period_col)) == 1
    return (
        labelled_df.groupBy(period_col, _valid_id(), "reject_reason")
        .agg(
            F.count("*").alias("rows"),
            F.min_by(passes_filter(settings), order_by).alias("kept"),
        )
        .withColumn("loaded", F.isnotnull("id") & is_first)
    )


def _valid_id() -> Column:
    return F.when(F.isnull("reject_reason"), F.col("id")).alias("id")


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0))
