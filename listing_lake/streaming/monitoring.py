"""Monitoring metrics computed incrementally from a stream of scraped records.

Each job stores counts and sums, which can be merged across batches, and has a companion function
that derives the reported metrics from the stored table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listing_lake.functions.columns import evaluate_once
from listing_lake.functions.dates import calendar_date, normalize_date
from listing_lake.operators.conversion import convert_records, label_records
from listing_lake.operators.filters import apply_business_filter
from listing_lake.schema import LISTING_SCHEMA, UNIT_PRICE
from listing_lake.settings import DEFAULT_FILTER, ON_TIME_DAYS, FilterSettings
from listing_lake.sources.table import Batch, Table
from listing_lake.streaming.sink import PublishFn, write_stream
from listing_lake.streaming.state import day_as_event_time, deduplicate_keep_first

OUTCOME_COUNTS_SCHEMA = "feed_date date, outcome string, row_count bigint"
LIVE_TOTALS_SCHEMA = (
    "section string, name string, count bigint, unit_price_sum double, "
    "earliest_date string, latest_date string"
)
WEEKLY_TOTALS_SCHEMA = (
    "week_start date, property_type string, scrapes bigint, unit_price_sum double"
)
QUARANTINE_SCHEMA = f"seq bigint, feed_date date, timing string, {LISTING_SCHEMA}"


def start_outcome_counts(
    records: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Count records per feed date and outcome. The state is tiny, so no watermark is needed."""
    outcome = F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    counts_df = (
        label_records(records)
        .groupBy("feed_date", outcome)
        .agg(F.count("*").alias("row_count"))
    )
    return write_stream(counts_df, table, table.replace, "complete", interval)


def outcome_rates(counts: DataFrame) -> DataFrame:
    """Add each outcome's share of the daily total to the stored counts."""
    daily_total = F.sum("row_count").over(Window.partitionBy("feed_date"))
    return counts.withColumn("share", F.col("row_count") / daily_total)


def start_live_totals(
    records: DataFrame,
    table: Table,
    settings: FilterSettings = DEFAULT_FILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each id's first valid record, if it passes the filter, by type and by municipality.

    Records must arrive in ``seq`` order. Ids are never evicted from state, so none is counted twice.
    """
    value_cols = ["scraping_date", "property_type", "municipality", UNIT_PRICE]
    deduped_df = deduplicate_keep_first(
        convert_records(records), ["id"], ["seq"], value_cols
    )
    dimensions = F.expr("stack(2, 'type', property_type, 'municipality', municipality)")
    increments_df = apply_business_filter(deduped_df, settings).select(
        dimensions.alias("section", "name"),
        F.lit(1).alias("count"),
        F.col(UNIT_PRICE).alias("unit_price_sum"),
        F.col("scraping_date").alias("earliest_date"),
        F.col("scraping_date").alias("latest_date"),
    )
    publish = _make_totals_publisher(
        table, count=F.sum, unit_price_sum=F.sum, earliest_date=F.min, latest_date=F.max
    )
    return write_stream(increments_df, table, publish, "update", interval)


def live_statistics(totals: DataFrame) -> DataFrame:
    """Return the count, mean unit price and date range per group from the stored live totals."""
    avg_price = (F.col("unit_price_sum") / F.col("count")).alias("avg_price_per_sqm")
    return totals.select(
        "section", "name", "count", avg_price, "earliest_date", "latest_date"
    )


def start_weekly_totals(
    records: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate on-time scrapes by id and day, then aggregate them by week and type.

    Records must arrive in ``feed_date`` order, and in ``seq`` order if a day spans several batches.
    A day's state is evicted once its scrapes can no longer be on time. Weekly totals are updated
    incrementally, so the output includes incomplete weeks.
    """
    on_time_df = (
        _with_timing(records)
        .filter(F.col("timing") == "on_time")
        .transform(convert_records)
        .withColumn("scraped_at", day_as_event_time(F.col("day")))
        .withWatermark("scraped_at", f"{ON_TIME_DAYS + 1} days")
    )
    deduped_df = deduplicate_keep_first(
        on_time_df,
        ["id", "scraped_at"],
        ["feed_date", "seq"],
        ["day", "property_type", UNIT_PRICE],
    )
    increments_df = deduped_df.select(
        F.date_sub("day", F.weekday("day")).alias("week_start"),
        "property_type",
        F.lit(1).alias("scrapes"),
        F.col(UNIT_PRICE).alias("unit_price_sum"),
    )
    publish = _make_totals_publisher(table, scrapes=F.sum, unit_price_sum=F.sum)
    return write_stream(increments_df, table, publish, "update", interval)


def start_set_aside(
    records: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Quarantine valid scrapes excluded from the weekly totals as late, future-dated or undated."""
    excluded_df = convert_records(
        _with_timing(records).filter(F.col("timing") != "on_time")
    )
    return write_stream(excluded_df, table, table.append, interval=interval)


def weekly_prices(totals: DataFrame) -> DataFrame:
    """Return the scrape count and mean unit price per week and type from the weekly totals."""
    avg_price = (F.col("unit_price_sum") / F.col("scrapes")).alias("avg_price_per_sqm")
    return totals.select("week_start", "property_type", "scrapes", avg_price)


def _make_totals_publisher(
    table: Table, **agg_funcs: Callable[[str], Column]
) -> PublishFn:
    """Build a callback that merges a batch into the totals, grouping by non-aggregated columns."""
    key_cols = [name for name in table.schema.fieldNames() if name not in agg_funcs]
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def publish(batch_df: DataFrame, batch: Batch) -> None:
        table.replace(
            table.read().unionByName(batch_df).groupBy(key_cols).agg(*agg_exprs), batch
        )

    return publish


def _with_timing(records: DataFrame) -> DataFrame:
    """Add ``day`` and ``timing`` using only the dates, so jobs can filter before converting."""
    day = calendar_date(normalize_date(F.col("scraping_date")))
    lag_days = F.datediff("feed_date", "day")
    timing = (
        F.when(F.isnull(lag_days), "undated")
        .when(lag_days < 0, "future")
        .when(lag_days > ON_TIME_DAYS, "late")
        .otherwise("on_time")
    )
    return records.withColumn("day", evaluate_once(day)).withColumn("timing", timing)
