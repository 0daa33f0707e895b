"""Streaming jobs that derive per-listing events from scraped records and append them to a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listing_lake.operators.conversion import convert_records
from listing_lake.operators.filters import apply_business_filter
from listing_lake.operators.keys import first_per_id, last_per_id, filter_new_ids
from listing_lake.operators.sequences import with_previous
from listing_lake.operators.skew import Lookup
from listing_lake.schema import MARKET_KEYS, UNIT_PRICE
from listing_lake.settings import DEFAULT_FILTER, MAX_ABSENCE_DAYS, FilterSettings
from listing_lake.sources.files import Folder
from listing_lake.sources.keyed_table import KeyedTable
from listing_lake.sources.table import Batch, Table
from listing_lake.streaming.sink import write_stream
from listing_lake.streaming.state import day_as_event_time
from listing_lake.workspace import cached, checkpoint

PRICE_EVENTS_SCHEMA = (
    "seq bigint, id string, feed_date date, old_price double, new_price double"
)
DELISTINGS_SCHEMA = "id string, last_seen date, first_seen date, scrapes bigint"
BARGAINS_SCHEMA = (
    f"id string, seq bigint, municipality string, property_type string, {UNIT_PRICE} double, "
    "benchmark_price_per_sqm double"
)

_LAST_PRICES_SCHEMA = "id string, new_price double"
# Prevents floating-point error from triggering an alert for a price exactly at the threshold.
_BARGAIN_TOLERANCE = 0.000001


def start_price_events(
    records: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append an event for every scrape that changes the price of a known id.

    Records must arrive in ``seq`` order. The event table is never read: the latest price per id is
    stored in a separate keyed state table. State is committed last, so a retried batch still reads
    the prices from before that batch.
    """
    last_prices = KeyedTable(
        table.spark, f"{table.location}/last_prices", _LAST_PRICES_SCHEMA
    )
    prices_df = convert_records(records).select(
        "id", "seq", "feed_date", F.col("price").alias("new_price")
    )

    def publish(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            lagged_df = with_previous(
                batch_df, "new_price", "old_price", last_prices.read_for(batch_df)
            )
            changes_df = checkpoint(
                lagged_df.filter(~F.equal_null("old_price", "new_price"))
            )
        if not table.holds(batch):
            table.append(changes_df.filter(F.isnotnull("old_price")), batch)
        last_prices.upsert(last_per_id(changes_df, "seq", ["new_price"]), batch)

    return write_stream(
        prices_df, last_prices, publish, interval=interval, side_tables=[table]
    )


def start_delistings(
    records: DataFrame,
    table: Table,
    max_absence_days: int = MAX_ABSENCE_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit a delisting each time an id is absent from the feed for over ``max_absence_days``.

    Records, valid or not, must arrive in ``feed_date`` order: absence is measured in event time,
    not processing time. Records over ``max_absence_days`` behind earlier batches are dropped.

    Each period of activity is a session window. Windows are merged per batch, because Spark's state
    store would persist every session, including the many that expire within their batch. Only open
    sessions are carried over, in a separate state table. State is committed last, so a retried
    batch still reads the sessions from before that batch.
    """
    if Folder(table.spark, table.location).has("progress"):
        raise FileExistsError(
            f"{table.location} holds another stream's events; use a new table"
        )
    open_sessions = Table(
        table.spark, f"{table.location}/open_stays", DELISTINGS_SCHEMA
    )
    feed_date = F.col("feed_date")
    activity_df = records.select(
        "id",
        feed_date.alias("last_seen"),
        feed_date.alias("first_seen"),
        F.lit(1).alias("scrapes"),
    )

    def is_expired(sessions_df: DataFrame) -> Column:
        """Return whether ``last_seen`` is over ``max_absence_days`` behind the latest session."""
        last_day = F.unix_date("last_seen")
        (max_day,) = sessions_df.agg(F.max(last_day)).first()
        return (
            F.lit(False) if max_day is None else last_day < max_day - max_absence_days
        )

    def publish(batch_df: DataFrame, batch: Batch) -> None:
        # Merged windows are sorted and need no hash aggregate. Only affects the cloned SparkSession.
        batch_df.sparkSession.conf.set(
            "spark.sql.execution.replaceHashWithSortAgg", "true"
        )
        state_df = open_sessions.read()
        combined_df = batch_df.filter(~is_expired(state_df)).unionByName(state_df)
        with cached(_merge_stays(combined_df, max_absence_days)) as sessions_df:
            expired = is_expired(sessions_df)
            if not table.holds(batch):
                # Null ids are not filtered earlier because those records also advance event time.
                table.append(sessions_df.filter(expired & F.isnotnull("id")), batch)
            open_sessions.replace(sessions_df.filter(~expired), batch)

    return write_stream(
        activity_df, open_sessions, publish, interval=interval, side_tables=[table]
    )


def price_benchmarks(
    listings_df: DataFrame,
    min_listings: int = 5,
    settings: FilterSettings = DEFAULT_FILTER,
) -> Lookup:
    """Return the mean unit price per municipality and type with enough listings after filtering."""
    averages_df = (
        apply_business_filter(listings_df, settings)
        .groupBy(*MARKET_KEYS)
        .agg(
            F.avg(UNIT_PRICE).alias("benchmark_price_per_sqm"),
            F.count("*").alias("listings"),
        )
    )
    return Lookup(
        averages_df.filter(F.col("listings") >= min_listings).drop("listings"),
        MARKET_KEYS,
    )


def start_bargain_alerts(
    records: DataFrame,
    table: Table,
    benchmarks: Lookup,
    max_ratio: float = 0.75,
    settings: FilterSettings = DEFAULT_FILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert once per id, on its first eligible scrape below ``max_ratio`` times its benchmark."""
    threshold = F.col("benchmark_price_per_sqm") * max_ratio - _BARGAIN_TOLERANCE

    def publish(batch_df: DataFrame, batch: Batch) -> None:
        bargains_df = benchmarks.join_to(batch_df).filter(F.col(UNIT_PRICE) < threshold)
        table.append(
            filter_new_ids(first_per_id(bargains_df, "seq"), table.read()), batch
        )

    scrapes_df = apply_business_filter(convert_records(records), settings)
    return write_stream(scrapes_df, table, publish, interval=interval)


def _merge_stays(sessions_df: DataFrame, max_absence_days: int) -> DataFrame:
    """Merge each id's partial sessions that end at most ``max_absence_days`` apart."""
    event_time = day_as_event_time(F.col("last_seen"))
    # The extra 12 hours ensure that no whole-day gap falls exactly on the session boundary.
    session_window = F.session_window(event_time, f"{max_absence_days} days 12 hours")
    return (
        sessions_df.groupBy("id", session_window)
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.min("first_seen").alias("first_seen"),
            F.sum("scrapes").alias("scrapes"),
        )
        .select(*sessions_df.columns)
    )
