"""Jobs that insert into or update a stored table. Each is atomic and idempotent."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.dates import calendar_date
from listing_lake.functions.text import normalize_whitespace
from listing_lake.operators.changes import get_effective_updates
from listing_lake.operators.conversion import (
    filter_valid,
    convert_records,
    get_dated_scrapes,
    filter_loadable,
    label_records,
    rejected,
)
from listing_lake.operators.keys import (
    first_per_id_with_count,
    first_per_id,
    last_per_id,
)
from listing_lake.schema import LISTING_VALUE_COLUMNS, RAW_SCHEMA
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Table, WrittenRows
from listing_lake.workspace import checkpoint

logger = logging.getLogger(__name__)


class InsertResult(NamedTuple):
    """The loadable row count (including existing and duplicate ids) and the inserted rows."""

    loadable_rows: int
    inserted: WrittenRows


class IncrementalLoadResult(NamedTuple):
    """The high watermark before and after an incremental load, and the inserted rows."""

    old_mark: date | None
    new_mark: date | None
    inserted: WrittenRows


def insert_new(
    table: ListingTable, offered: DataFrame, order: Column | str = "row_id"
) -> InsertResult:
    """Append the first loadable row for each new id, leaving existing listings unchanged."""
    deduplicated_df = checkpoint(
        first_per_id_with_count(filter_loadable(offered), order, LISTING_VALUE_COLUMNS)
    )
    inserted = table.insert_absent(deduplicated_df)
    (loadable_count,) = deduplicated_df.agg(F.zeroifnull(F.sum("count"))).first()
    logger.info("Inserted %d of %d loadable rows", inserted.count, loadable_count)
    return InsertResult(loadable_count, inserted)


def upsert(
    table: ListingTable, offered: DataFrame, order: Column | str = "row_id"
) -> DataFrame:
    """Upsert the last loadable row per id and return new or changed rows with their ``action``."""
    latest_df = checkpoint(
        last_per_id(filter_loadable(offered), order, LISTING_VALUE_COLUMNS)
    )
    changes_df = checkpoint(get_effective_updates(latest_df, table.read_for(latest_df)))
    table.upsert(changes_df)
    return changes_df


def load_after_mark(table: ListingTable, records: DataFrame) -> IncrementalLoadResult:
    """Insert new ids scraped after the high watermark, the table's latest valid scraping date."""
    scrapes_df = get_dated_scrapes(records)
    old_watermark = _get_high_watermark(table.read())
    if old_watermark is not None:
        # The feed_date predicate is logically redundant, but it enables file skipping.
        scrapes_df = scrapes_df.filter(
            (F.col("day") > old_watermark) & (F.col("feed_date") > old_watermark)
        )
    inserted = table.insert_absent(
        first_per_id(scrapes_df, "seq", LISTING_VALUE_COLUMNS)
    )
    new_watermark = _get_high_watermark(inserted.rows) or old_watermark
    logger.info(
        "Inserted %d rows; the mark went from %s to %s",
        inserted.count,
        old_watermark,
        new_watermark,
    )
    return IncrementalLoadResult(old_watermark, new_watermark, inserted)


def backfill(
    table: ListingTable, records: DataFrame, start_date: str, end_date: str
) -> None:
    """Reload an inclusive scraping date range, compared as strings. Other listings are unchanged."""
    in_range = F.col("scraping_date").between(start_date, end_date)
    scrapes_df = convert_records(records).filter(in_range)
    table.replace_where(
        in_range, first_per_id(scrapes_df, "seq", LISTING_VALUE_COLUMNS)
    )


def get_unrepaired_table(table: Table) -> Table:
    """Return the table of records still rejected after the last repair, with their new reason."""
    return Table(
        table.spark,
        f"{table.location}/unrepaired",
        f"{RAW_SCHEMA}, reject_reason string",
    )


def replay_repaired(table: ListingTable, records: DataFrame) -> DataFrame:
    """Normalise whitespace in unparsable prices and reprocess those records.

    Returns the inserted listings, each with the ``seq`` of its source record.
    """
    repaired_df = (
        label_records(records)
        .filter(F.col("reject_reason") == "unparsable_price")
        .select(*records.columns)
        .withColumn("raw_price", normalize_whitespace(F.col("raw_price")))
    )
    relabelled_df = checkpoint(label_records(repaired_df))
    recovered_df = first_per_id(filter_valid(relabelled_df), "seq")
    inserted = table.insert_absent(recovered_df)
    get_unrepaired_table(table).replace(rejected(relabelled_df))
    return inserted.rows.join(recovered_df.select("id", "seq"), "id")


def _get_high_watermark(listings_df: DataFrame) -> date | None:
    return listings_df.agg(F.max(calendar_date(F.col("scraping_date")))).first()[0]
