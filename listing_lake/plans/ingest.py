"""Ingest feed files, quarantining invalid lines with a reject reason instead of failing a load."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.conversion import filter_valid, rejected
from listing_lake.operators.decoding import decode_lines, label_lines
from listing_lake.operators.keys import first_per_id
from listing_lake.schema import LISTING_COLUMNS, LISTING_VALUE_COLUMNS, SCRAPED_FIELDS
from listing_lake.session import fitting_defaults, run_concurrently
from listing_lake.sources.feed_files import (
    POSITION_COLUMNS,
    feed_sort_key,
    compute_line_offsets,
    read_feed,
    with_line_numbers,
)
from listing_lake.sources.table import Table
from listing_lake.workspace import cached, checkpoint

QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, reject_reason string, line_text string"
)

logger = logging.getLogger(__name__)


class ScanResult(NamedTuple):
    """Records parsed from a feed and the number of malformed lines skipped."""

    records: DataFrame
    skipped_lines: int


@dataclass(frozen=True)
class ValidationResult:
    """Feed lines labelled with ``reject_reason``, plus line offsets and counts per input split."""

    lines: DataFrame
    shifts: DataFrame

    @property
    def valid_lines(self) -> int:
        """The number of lines without a ``reject_reason``."""
        return self._totals.valid

    @property
    def rejected_lines(self) -> int:
        """The number of lines with a ``reject_reason``."""
        return self._totals.rejected

    @cached_property
    def _totals(self) -> Row:
        sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("valid", "rejected"))
        return self.shifts.agg(*sums).first()


def scan_feed(spark: SparkSession, feed_path: str) -> ScanResult:
    """Parse feed files into the six raw fields, with file name and line number."""
    decoded_df = decode_lines(read_feed(spark, feed_path))
    with fitting_defaults(spark):
        decoded_df = checkpoint(
            decoded_df.select(*POSITION_COLUMNS, *SCRAPED_FIELDS, "well_formed")
        )
    skipped_count = decoded_df.filter("not well_formed").count()
    logger.info("Skipped %d malformed lines of %s", skipped_count, feed_path)
    records_df = with_line_numbers(decoded_df.filter("well_formed"), decoded_df)
    return ScanResult(
        records_df.select("file_name", "line_no", *SCRAPED_FIELDS), skipped_count
    )


def split_feed(feed_path: str, valid_table: Table, quarantine_table: Table) -> None:
    """Overwrite ``valid_table`` with valid listings and ``quarantine_table`` with rejected lines."""
    with triage(read_feed(valid_table.spark, feed_path)) as feed:
        run_concurrently(
            valid_table.spark,
            lambda: valid_table.replace(filter_valid(feed.lines)),
            lambda: quarantine_table.replace(
                get_rejected_lines(feed.lines, feed.shifts)
            ),
        )


def get_quarantine_table(table: Table) -> Table:
    """Return the table of lines rejected while loading ``table``."""
    return Table(table.spark, f"{table.location}/quarantine", QUARANTINE_SCHEMA)


@contextmanager
def triage(lines: DataFrame) -> Iterator[ValidationResult]:
    """Validate and cache feed lines for a ``with`` block. Only rejected lines keep their raw text.

    A single pass computes the counts for both totals and line numbers. It also materialises the
    cache, so concurrent writes do not each parse the feed.
    """
    rejected_text = F.when(
        F.isnotnull("reject_reason"), F.make_valid_utf8("line_text")
    ).alias("line_text")
    labelled_df = label_lines(lines).select(
        *POSITION_COLUMNS, *LISTING_COLUMNS, "reject_reason", rejected_text
    )
    with fitting_defaults(lines.sparkSession), cached(labelled_df):
        offsets_df = compute_line_offsets(
            labelled_df,
            valid=F.count_if(F.isnull("reject_reason")),
            rejected=F.count("reject_reason"),
        )
        feed = ValidationResult(labelled_df, checkpoint(offsets_df))
        if logger.isEnabledFor(logging.INFO):
            total_lines = feed.valid_lines + feed.rejected_lines
            logger.info(
                "Read %d lines and rejected %d of them",
                total_lines,
                feed.rejected_lines,
            )
        yield feed


def get_rejected_lines(
    labelled_df: DataFrame, offsets_df: DataFrame | None = None
) -> DataFrame:
    """Return rejected lines with line numbers. Pass the ``triage`` offsets to avoid a recount."""
    return with_line_numbers(rejected(labelled_df), labelled_df, shifts=offsets_df)


def get_first_valid_lines(labelled_df: DataFrame) -> DataFrame:
    """Return valid listings deduplicated by id, keeping the first in feed order."""
    return first_per_id(
        filter_valid(labelled_df), feed_sort_key(), LISTING_VALUE_COLUMNS
    )
