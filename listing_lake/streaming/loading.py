"""Streaming ingestion into the keyed listing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listing_lake.operators.changes import drop_stale_updates
from listing_lake.operators.conversion import filter_valid_dates, filter_loadable
from listing_lake.operators.keys import last_per_id
from listing_lake.plans.ingest import (
    get_first_valid_lines,
    get_quarantine_table,
    get_rejected_lines,
    triage,
)
from listing_lake.session import run_concurrently
from listing_lake.sources.feed_files import with_row_numbers
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Batch
from listing_lake.streaming.sink import write_stream
from listing_lake.workspace import checkpoint


def start_feed_load(
    lines: DataFrame, table: ListingTable, interval: str | None = None
) -> StreamingQuery:
    """Insert each new id's first valid line from ``stream_feed`` and quarantine invalid lines.

    Ids are deduplicated against the target table itself, so known ids never expire.
    """
    quarantine = get_quarantine_table(table)

    def publish(batch_df: DataFrame, batch: Batch) -> None:
        with triage(with_row_numbers(batch_df)) as triaged:
            staged_listings, staged_rejects = run_concurrently(
                batch_df.sparkSession,
                lambda: table.stage_absent(get_first_valid_lines(triaged.lines)),
                lambda: quarantine.stage(
                    get_rejected_lines(triaged.lines, triaged.shifts)
                ),
            )
        if not quarantine.holds(batch):
            quarantine.publish_append(staged_rejects.path, batch)
        table.publish_append(staged_listings.path, batch)

    return write_stream(
        lines, table, publish, interval=interval, side_tables=[quarantine]
    )


def start_newest_upsert(
    offered: DataFrame, table: ListingTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the row with the latest valid scraping date per id, regardless of arrival order.

    Ties go to the incoming row over the stored one, then to the higher ``row_id``. The table has
    no ``row_id``, so the latest incoming row per id is kept in streaming state.
    """
    latest_df = last_per_id(
        filter_valid_dates(filter_loadable(offered)), F.struct("day", "row_id")
    )

    def publish(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = checkpoint(batch_df)
        table.upsert(drop_stale_updates(updates_df, table.read_for(updates_df)), batch)

    return write_stream(latest_df, table, publish, "update", interval)
