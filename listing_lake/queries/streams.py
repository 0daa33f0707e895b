"""Streaming jobs, each replayed over a full archive in several micro-batches with restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources import dataset
from listing_lake.sources.table import Table
from listing_lake.streaming import events, loading
from listing_lake.streaming.replay import replay_feed, replay_rows
from listing_lake.streaming.watches import STREAM_MONITORS
from listing_lake.workspace import scratch_folder


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed files as they arrive, inserting only new ids, and return the final table."""
    table = dataset.copy_stored_listings(spark, data_dir)
    job = partial(loading.start_feed_load, table=table)
    replay_feed(dataset.feed_lines(spark, data_dir, spread=False), job)
    return table.read()


def stream_upsert_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest scrape of each listing as staged rows arrive and return the final table."""
    table = dataset.copy_stored_listings(spark, data_dir)
    job = partial(loading.start_newest_upsert, table=table)
    replay_rows(dataset.staged_listings(spark, data_dir), "row_id", job)
    return table.read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count valid and rejected records by feed date and reject reason."""
    return _run_replay(dataset.raw_listings(spark, data_dir), "seq", "reject-rates")


def stream_live_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running statistics of published listings by type and municipality."""
    return _run_replay(dataset.raw_listings(spark, data_dir), "seq", "live-statistics")


def stream_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly unit prices, quarantining late, future-dated and undated scrapes."""
    raw_df = dataset.raw_listings(spark, data_dir)
    return _run_replay(raw_df, "feed_date", "weekly-prices", "set-aside")


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each scrape that changes the price of a previously seen listing."""
    return _run_replay(dataset.raw_listings(spark, data_dir), "seq", "price-changes")


def stream_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each listing that has been missing from the feed for more than 60 days."""
    observations_df = dataset.raw_listings(spark, data_dir, spread=False).select(
        "id", "feed_date"
    )
    return _run_replay(observations_df, "feed_date", "delistings")


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming listing priced well below the stored mean for its market."""
    benchmarks = events.price_benchmarks(dataset.stored_listings(spark, data_dir))
    raw_df = dataset.raw_listings(spark, data_dir)
    return _run_replay(raw_df, "seq", "bargains", benchmarks=benchmarks)


def _run_replay(
    df: DataFrame, order_col: str, monitor: str, *other_monitors: str, **options
) -> DataFrame:
    """Replay ``df`` through each named monitor into a new table; return the first one's view."""
    spark, tables, jobs = df.sparkSession, {}, []
    for name in (monitor, *other_monitors):
        tables[name] = Table(
            spark, scratch_folder(spark, name), STREAM_MONITORS[name].schema
        )
        jobs.append(partial(STREAM_MONITORS[name].start, table=tables[name], **options))
    replay_rows(df, order_col, *jobs)
    return STREAM_MONITORS[monitor].view(tables[monitor].read())
