"""Full refresh: build a filtered, deduplicated table and its statistics from feed files."""

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.accounting import compute_run_counts
from listing_lake.operators.filters import apply_business_filter
from listing_lake.operators.report import build_report, report_as_dict
from listing_lake.plans.ingest import (
    get_first_valid_lines,
    get_quarantine_table,
    get_rejected_lines,
    triage,
)
from listing_lake.session import run_concurrently
from listing_lake.settings import (
    DEFAULT_FEED_PATH,
    DEFAULT_FILTER,
    DEFAULT_TABLE_LOCATION,
    NO_LIMITS,
    FilterSettings,
    RefreshLimits,
)
from listing_lake.sources.feed_files import feed_fingerprint, feed_sort_key, read_feed
from listing_lake.sources.journal import Journal
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Table, WrittenRows
from listing_lake.workspace import checkpoint

RUN_LOG_SCHEMA = (
    "file_name string, lines_read bigint, total_records bigint, loaded_count bigint, "
    "filtered_count bigint"
)
_HISTORY_SCHEMA = (
    "published_at timestamp, feed_path string, rejected_lines bigint, total_records bigint, "
    "filtered_count bigint"
)

logger = logging.getLogger(__name__)


class RefreshRefusedError(RuntimeError):
    """Raised when a refresh exceeds its data quality limits. The table is left unchanged."""


@dataclass(frozen=True)
class RefreshResult:
    """Refresh metrics: valid lines (including duplicate ids), retained listings and their report."""

    total_records: int
    filtered_count: int
    report: DataFrame
    elapsed_seconds: float

    def as_dict(self) -> dict[str, Any]:
        """Return the result as a JSON-serialisable dict."""
        return {
            "total_records": self.total_records,
            "filtered_count": self.filtered_count,
            "stats": report_as_dict(self.report),
            "elapsed_seconds": round(self.elapsed_seconds, 2),
        }


@dataclass(frozen=True)
class StagedRefresh:
    """New table contents that are written and validated but not yet visible to readers."""

    feed_path: str
    table: ListingTable
    listings: WrittenRows
    rejects: WrittenRows
    total_records: int
    rejected_lines: int

    def check(self, limits: RefreshLimits) -> None:
        """Raise ``RefreshRefusedError`` if the reject rate or row count drop exceeds ``limits``."""
        total_lines = self.total_records + self.rejected_lines
        if self.rejected_lines > limits.max_rejected_share * total_lines:
            self._refuse(
                f"{self.rejected_lines} of {total_lines} lines were rejected; see {self.rejects.path}"
            )
        if limits.max_lost_share < 1:
            old_count = self.table.read().count()
            new_count = self.listings.count
            if old_count - new_count > limits.max_lost_share * old_count:
                self._refuse(
                    f"the table would shrink from {old_count} to {new_count} rows"
                )

    def publish(self) -> None:
        """Overwrite the table and its quarantine table, then update the refresh history."""
        self.table.publish_replace(self.listings.path)
        get_quarantine_table(self.table).publish_replace(self.rejects.path)
        _get_refresh_journal(self.table).add(
            {
                "published_at": datetime.now(timezone.utc).isoformat(),
                "feed_path": self.feed_path,
                "rejected_lines": self.rejected_lines,
                "total_records": self.total_records,
                "filtered_count": self.listings.count,
            }
        )
        logger.info(
            "Published %d listings from %d valid lines",
            self.listings.count,
            self.total_records,
        )

    def _refuse(self, reason: str) -> NoReturn:
        # The fix may be a rule change, so the next run must reread the feed rather than resume.
        self.table.release()
        get_quarantine_table(self.table).release()
        raise RefreshRefusedError(reason)


def run_refresh(
    spark: SparkSession,
    feed_path: str = DEFAULT_FEED_PATH,
    table_location: str = DEFAULT_TABLE_LOCATION,
    settings: FilterSettings = DEFAULT_FILTER,
    limits: RefreshLimits = NO_LIMITS,
) -> RefreshResult:
    """Overwrite a table with the feed's listings that pass the filter, and build its report.

    The overwrite is atomic: a failed run leaves either the old or the new table and can be retried.
    """
    start_time = time.monotonic()
    table = ListingTable(spark, table_location)
    staged = stage_refresh(feed_path, table, settings)
    staged.check(limits)
    staged.publish()
    report_df = checkpoint(build_report(table.read()))
    elapsed = time.monotonic() - start_time
    logger.info("Refreshed %s in %.2f seconds", table.location, elapsed)
    return RefreshResult(
        staged.total_records, staged.listings.count, report_df, elapsed
    )


def load_unfiltered(feed_path: str, table: ListingTable) -> int:
    """Overwrite a table with all of the feed's listings and return the number of valid lines."""
    staged = stage_refresh(feed_path, table, settings=None)
    staged.publish()
    return staged.total_records


def stage_refresh(
    feed_path: str,
    table: ListingTable,
    settings: FilterSettings | None = DEFAULT_FILTER,
) -> StagedRefresh:
    """Stage the first valid line per id, if it passes the filter, and all rejected lines.

    Reuses the rows staged by an interrupted run if the feed files, the filter settings and the
    table are unchanged.
    """
    source = {
        "feed": feed_fingerprint(table.spark, feed_path),
        "filter": repr(settings),
    }
    if pending_refresh := _find_pending_refresh(feed_path, table, source):
        logger.info(
            "Resuming a stopped refresh with the rows in %s",
            pending_refresh.listings.path,
        )
        return pending_refresh
    quarantine_table = get_quarantine_table(table)
    with triage(read_feed(table.spark, feed_path)) as feed:
        listings_df = get_first_valid_lines(feed.lines)
        if settings is not None:
            listings_df = apply_business_filter(listings_df, settings)
        staged_listings, staged_rejects = run_concurrently(
            table.spark,
            lambda: table.stage(listings_df),
            lambda: quarantine_table.stage(get_rejected_lines(feed.lines, feed.shifts)),
        )
    table.reserve(staged_listings, {"source": source, "lines": feed.valid_lines})
    quarantine_table.reserve(
        staged_rejects, {"source": source, "lines": feed.rejected_lines}
    )
    return StagedRefresh(
        feed_path,
        table,
        staged_listings,
        staged_rejects,
        feed.valid_lines,
        feed.rejected_lines,
    )


def get_refresh_history(table: Table) -> DataFrame:
    """Return the publish time, feed path and counts for each refresh of ``table``."""
    return _get_refresh_journal(table).read(_HISTORY_SCHEMA)


def get_run_log_table(table: Table) -> Table:
    """Return the table of per-file counts written by ``refresh_per_file``."""
    return Table(table.spark, f"{table.location}/runs", RUN_LOG_SCHEMA)


def refresh_per_file(
    feed_path: str, table: ListingTable, settings: FilterSettings = DEFAULT_FILTER
) -> None:
    """Run the equivalent of one full refresh per feed file, in file name order.

    Each run would overwrite the previous one, so all counts are computed in a single pass and only
    the last file's listings are stored. The run log retains rows for files from earlier feeds.
    """
    with triage(read_feed(table.spark, feed_path)) as feed:
        counts_df = compute_run_counts(
            feed.lines, feed_sort_key(), "file_name", settings=settings
        )
        runs_df = checkpoint(counts_df.withColumnRenamed("rows_received", "lines_read"))
        (last_file,) = runs_df.agg(F.max("file_name")).first()
        is_last_file = F.col("file_name") == last_file
        last_lines_df = feed.lines.filter(is_last_file)
        last_offsets_df = feed.shifts.filter(is_last_file)
        run_concurrently(
            table.spark,
            lambda: table.replace(
                apply_business_filter(get_first_valid_lines(last_lines_df), settings)
            ),
            lambda: get_quarantine_table(table).replace(
                get_rejected_lines(last_lines_df, last_offsets_df)
            ),
        )
    run_log = get_run_log_table(table)
    run_log.replace(
        run_log.read().join(runs_df, "file_name", "left_anti").unionByName(runs_df)
    )


def _find_pending_refresh(
    feed_path: str, table: ListingTable, source: dict[str, str]
) -> StagedRefresh | None:
    """Return the refresh staged from ``source`` but not yet published or refused, if any."""
    listings = table.reserved()
    rejects = get_quarantine_table(table).reserved()
    if not all(
        reservation and reservation.note.get("source") == source
        for reservation in (listings, rejects)
    ):
        return None
    return StagedRefresh(
        feed_path,
        table,
        listings.written,
        rejects.written,
        listings.note["lines"],
        rejects.note["lines"],
    )


def _get_refresh_journal(table: Table) -> Journal:
    return Journal(table.spark, f"{table.location}/refreshes")
