"""Apply dated loads exactly once and record them in a ledger."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.constraints import require_columns
from listing_lake.operators.conversion import is_loadable
from listing_lake.operators.keys import first_per_id
from listing_lake.sources.journal import Journal
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Batch

_WRITER_ID = "ledger"
_LEDGER_SCHEMA = (
    "number int, load_date date, rows_received bigint, rows_offered bigint, "
    "rows_inserted bigint, table_rows bigint"
)


@dataclass(frozen=True)
class LedgerEntry:
    """A load's ledger entry. ``path`` points to the rows it inserts, if any."""

    number: int
    load_date: str
    rows_received: int
    rows_offered: int
    rows_inserted: int
    table_rows: int
    path: str | None


class LoadLedger:
    """Loads incoming rows into a table, one load per ``load_date``, inserting only new ids.

    Each entry is also stored in the metadata of the commit that appends the load's rows. If the job
    fails before updating the ledger, reopening the ledger recovers the entry from that commit.
    """

    def __init__(self, table: ListingTable):
        self.table = table
        self._entries = Journal(table.spark, f"{table.location}/ledger")
        last_batch = table.last_batch(_WRITER_ID)
        if last_batch is not None and last_batch.number > len(self._entries):
            self.record(LedgerEntry(**last_batch.note))

    def __len__(self) -> int:
        return len(self._entries)

    def read(self) -> DataFrame:
        """Return one row per completed load."""
        return self._entries.read(_LEDGER_SCHEMA)

    def finished(self, after: int = 0) -> list[LedgerEntry]:
        """Return completed loads numbered above ``after``, in the order they were applied."""
        return [
            LedgerEntry(**self._entries.record(index + 1))
            for index in range(after, len(self))
        ]

    def inserted_rows(self, after: int = 0) -> DataFrame:
        """Return listings inserted by loads numbered above ``after``, with the load ``number``."""
        paths = [entry.path for entry in self.finished(after) if entry.path]
        partition_date = F.regexp_extract(
            "_metadata.file_path", "load_date=([^/]+)/[^/]+$", 1
        )
        return (
            self.table.spark.read.schema(self.table.schema)
            .parquet(*paths)
            .withColumn("load_date", partition_date.cast("date"))
            .join(self.read().select("load_date", "number"), "load_date")
        )

    def apply(self, incoming_df: DataFrame) -> None:
        """Apply all pending loads in date order."""
        for entry in self.prepare(incoming_df):
            self.append(entry)
            self.record(entry)

    def prepare(self, incoming_df: DataFrame) -> list[LedgerEntry]:
        """Stage the rows of all pending loads with a single shared table scan."""
        is_completed = F.col("load_date").isin(
            [entry.load_date for entry in self.finished()]
        )
        pending_df = require_columns(incoming_df).filter(~is_completed)
        deduplicated_df = first_per_id(
            pending_df.filter(is_loadable()), F.struct("load_date", "row_id")
        )
        staged = self.table.stage_absent(deduplicated_df, partition_by=["load_date"])

        entries = []
        table_rows = self.table.read().count()
        for load_date, received, loadable, inserted in _collect_load_counts(
            pending_df, staged.rows
        ):
            table_rows += inserted
            path = f"{staged.path}/load_date={load_date}" if inserted else None
            load_number = len(self) + len(entries) + 1
            entries.append(
                LedgerEntry(
                    load_number,
                    str(load_date),
                    received,
                    loadable,
                    inserted,
                    table_rows,
                    path,
                )
            )
        return entries

    def append(self, entry: LedgerEntry) -> None:
        """Append a load's staged rows to the table."""
        self.table.publish_append(
            entry.path, Batch(_WRITER_ID, entry.number, asdict(entry))
        )

    def record(self, entry: LedgerEntry) -> None:
        """Record an appended load as completed."""
        self._entries.add(asdict(entry))


def _collect_load_counts(pending_df: DataFrame, inserted_df: DataFrame) -> list[tuple]:
    """Collect received, loadable and inserted counts by load date (only one small row per day)."""
    pending_counts_df = pending_df.groupBy("load_date").agg(
        F.count("*"), F.count_if(is_loadable()).alias("ok")
    )
    counts_df = pending_counts_df.join(
        inserted_df.groupBy("load_date").count(), "load_date", "left"
    )
    return sorted(counts_df.fillna({"count": 0}).collect())
