"""Roll back loads using row-level lineage that records which load inserted each listing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.conversion import filter_loadable
from listing_lake.operators.keys import first_per_id
from listing_lake.schema import LISTING_SCHEMA, LISTING_VALUE_COLUMNS
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Batch

_WRITER_ID = "traced loads"


class LineageTable(ListingTable):
    """Listings with their ``load_date`` and a ``reinstated`` flag for rows inserted by a rollback.

    Both are null for the table's initial listings. The active load dates are committed atomically
    with their rows, so a failed write changes neither.
    """

    COLUMNS = f"{LISTING_SCHEMA}, load_date date, reinstated boolean"

    def loads(self) -> set[date]:
        """Return the dates of loads that have been applied and not rolled back."""
        last_batch = self.last_batch(_WRITER_ID)
        return (
            set(map(date.fromisoformat, last_batch.note["loads"]))
            if last_batch
            else set()
        )

    def apply(self, incoming_df: DataFrame) -> None:
        """Apply incoming loads in date order, inserting the first loadable row for each new id."""
        load_dates = {
            day for (day,) in incoming_df.select("load_date").distinct().collect()
        }
        self.insert_absent(
            _deduplicate_staged_rows(incoming_df, False),
            self._noting(self.loads() | load_dates),
        )

    def undo(self, load_date: date, incoming_df: DataFrame) -> None:
        """Delete a load's listings and insert the rows later loads skipped as their duplicates.

        ``incoming_df`` must contain those later loads. Rolling back an inactive load is a no-op.
        """
        if load_date not in self.loads():
            return
        is_target_load = F.col("load_date") == load_date
        is_later_load = F.col("load_date").isin(
            [day for day in self.loads() if day > load_date]
        )
        deleted_ids_df = self.read().filter(is_target_load).select("id")
        reinstated_df = _deduplicate_staged_rows(
            incoming_df.filter(is_later_load), True
        ).join(deleted_ids_df, "id", "left_semi")
        self.replace_where(
            is_target_load, reinstated_df, self._noting(self.loads() - {load_date})
        )

    def _noting(self, load_dates: set[date]) -> Batch:
        return Batch(
            _WRITER_ID, self.version, {"loads": sorted(map(date.isoformat, load_dates))}
        )


def _deduplicate_staged_rows(incoming_df: DataFrame, reinstated: bool) -> DataFrame:
    sort_key = F.struct("load_date", "row_id")
    columns = [*LISTING_VALUE_COLUMNS, "load_date"]
    deduplicated_df = first_per_id(filter_loadable(incoming_df), sort_key, columns)
    return deduplicated_df.withColumn("reinstated", F.lit(reinstated))
