"""Versioned Parquet tables with atomic commits and snapshot isolation.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, every write
goes to a new directory and is committed by a manifest file listing the table's data directories::

    <location>/data/<random name>/part-*.parquet
    <location>/versions/0000000001.json

If a job fails before writing the manifest, none of its changes are visible to readers.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.operators.constraints import require_columns
from listing_lake.sources.files import Folder
from listing_lake.sources.journal import Journal

SMALL_WRITE_BYTES = 128 * 2**20


class Batch(NamedTuple):
    """A batch identifier with optional metadata. Tables track the latest batch per writer."""

    writer: str
    number: int
    note: dict[str, Any] | None = None


@dataclass(frozen=True)
class WrittenRows:
    """Rows read back from a data directory; ``count`` is set if the table has validated them."""

    path: str
    rows: DataFrame
    count: int | None = None

    def holds_row(self) -> Column:
        """Return a predicate matching this write's rows. Only valid for append-only tables."""
        return F.col("_metadata.file_path").contains(basename(self.path))


class ReservedRows(NamedTuple):
    """Staged rows that any later job may commit, with metadata from the job that wrote them."""

    written: WrittenRows
    note: dict[str, Any]


class Table:
    """A table snapshot taken at construction, plus the changes committed through this instance.

    Commits use optimistic concurrency: they raise ``ConcurrentWriteError`` if another job has
    committed in the meantime, so none is based on stale data. A table without versions is empty.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = Folder(spark, location).url
        self.schema = StructType.fromDDL(schema)
        self._versions = Journal(spark, f"{self.location}/versions")
        manifest = self._versions.record(self.version) if self.version else {}
        self._paths: list[str] = manifest.get("paths", [])
        self._batches = {
            batch["writer"]: Batch(**batch) for batch in manifest.get("batches", [])
        }

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._versions)

    def read(self) -> DataFrame:
        """Return the current snapshot. The DataFrame is unaffected by later commits."""
        return self._read(self._paths)

    def register(self, name: str) -> None:
        """Register the current snapshot as a temporary view."""
        self.read().createOrReplaceTempView(name)

    def last_batch(self, writer: str) -> Batch | None:
        """Return the latest batch committed by a writer, if any."""
        return self._batches.get(writer)

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch is already committed, so a retry would duplicate its rows."""
        last_committed = self.last_batch(batch.writer)
        return last_committed is not None and batch.number <= last_committed.number

    def unused_folders(self) -> list[str]:
        """List data directories this version does not reference: replaced or orphaned writes.

        They are safe to delete once no job is reading an older version or about to commit.
        Reserved rows are excluded.
        """
        data_dir = Folder(self.spark, f"{self.location}/data")
        referenced = {name for path in self._paths for name in path.split("/")}
        if reserved := self.reserved():
            referenced.add(basename(reserved.written.path))
        return [
            f"{data_dir.url}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def start_from(self, parquet_path: str) -> None:
        """Make the table a shallow clone of existing Parquet data, which is never modified."""
        self._commit([Folder(self.spark, parquet_path).url])

    def stage(
        self, df: DataFrame, partition_by: Sequence[str] = (), prefix: str = ""
    ) -> WrittenRows:
        """Cast rows to the table schema by column name and write them without committing."""
        column_names = self.schema.fieldNames()
        cast_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        extra_partition_cols = [
            column for column in partition_by if column not in column_names
        ]
        path = self._new_folder(prefix)
        output_df = require_columns(df, column_names).select(
            *cast_cols, *extra_partition_cols
        )
        if partition_by:
            # Rebalance to write small partitions as one file and split large ones across tasks.
            output_df = output_df.hint("rebalance", *partition_by)
        output_df.write.partitionBy(*partition_by).parquet(path)
        return WrittenRows(path, self.spark.read.schema(output_df.schema).parquet(path))

    def reserve(self, written: WrittenRows, metadata: dict[str, Any]) -> None:
        """Retain staged rows for later jobs until the next commit or reservation."""
        self._reservations().add(
            {
                "version": self.version,
                "folder": basename(written.path),
                "bytes": self._size(written.path),
                "count": written.count,
                "note": metadata,
            }
        )

    def reserved(self) -> ReservedRows | None:
        """Return the rows reserved at this version, unless any of their files were deleted."""
        journal = self._reservations()
        data_dir = Folder(self.spark, f"{self.location}/data")
        latest = journal.record(len(journal)) if journal else {}
        if latest.get("version") != self.version or not data_dir.has(latest["folder"]):
            return None
        path = f"{data_dir.url}/{latest['folder']}"
        if self._size(path) != latest["bytes"]:
            return None
        return ReservedRows(
            WrittenRows(path, self._read([path]), latest["count"]), latest["note"]
        )

    def release(self) -> None:
        """Release any reservation, leaving its files orphaned."""
        self._reservations().add({})

    def publish_append(self, path: str | None, batch: Batch | None = None) -> None:
        """Commit staged rows as an append. Without a path, only mark the batch as committed."""
        self._commit([*self._paths, path] if path else self._paths, batch)

    def publish_replace(self, path: str, batch: Batch | None = None) -> None:
        """Commit staged rows as a full overwrite."""
        self._commit([path], batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> WrittenRows:
        """Stage rows and append them to the table."""
        written = self.stage(df)
        self.publish_append(written.path, batch)
        return written

    def replace(self, df: DataFrame, batch: Batch | None = None) -> WrittenRows:
        """Stage rows and overwrite the table. ``df`` may be derived from the table itself."""
        written = self.stage(df)
        self.publish_replace(written.path, batch)
        return written

    def compact(self) -> None:
        """Compact the files of small writes. Larger writes are neither read nor rewritten."""
        sizes = {path: self._size(path) for path in self._paths}
        small_paths = [path for path, size in sizes.items() if size < SMALL_WRITE_BYTES]
        large_paths = [
            path for path, size in sizes.items() if size >= SMALL_WRITE_BYTES
        ]
        if len(small_paths) > 1:
            self._commit(
                [
                    *large_paths,
                    self.stage(self._read(small_paths).hint("rebalance")).path,
                ]
            )

    def _reservations(self) -> Journal:
        return Journal(self.spark, f"{self.location}/reserved")

    def _new_folder(self, prefix: str) -> str:
        return f"{self.location}/data/{prefix}{uuid.uuid4().hex}"

    def _size(self, path: str) -> int:
        return Folder(self.spark, path).total_bytes()

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, paths: list[str], batch: Batch | None = None) -> None:
        batches = {**self._batches, batch.writer: batch} if batch else self._batches
        self._versions.add(
            {"paths": paths, "batches": list(map(Batch._asdict, batches.values()))}
        )
        self._paths, self._batches = paths, batches
