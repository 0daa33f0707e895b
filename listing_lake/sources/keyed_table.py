"""Merge-on-read tables with one row per id, where update cost scales with the size of the update.

Ids are spread across all files, so even a small update would otherwise rewrite every file. Updates
are instead appended as change directories. The directories before the first of these form the base.
After that, the latest row for an id takes precedence, and a row with only an id is a tombstone.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import any_of
from listing_lake.operators.keys import (
    anti_join_on_id,
    build_batch_filter,
    is_large,
    last_per_id,
)
from listing_lake.sources.table import Batch, Table, WrittenRows
from listing_lake.workspace import checkpoint

# Compact changes into the base once they reach this fraction of its size, which bounds write
# amplification to a constant factor.
FOLD_SHARE = 0.1

_CHANGES = "changes-"


class KeyedTable(Table):
    """A table with a unique ``id`` column. A write must not contain duplicate ids."""

    def read(self) -> DataFrame:
        return self._merged(lambda rows: rows)

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read at least the rows matching a materialized batch's ids; see ``build_batch_filter``."""
        return (
            self._merged(build_batch_filter(batch_df))
            if self._is_large()
            else self.read()
        )

    def stage_absent(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> WrittenRows:
        """Stage rows whose id is not already in the table. The input is evaluated only once."""
        rows = checkpoint(rows) if self._is_large() else rows
        return self.stage(anti_join_on_id(rows, self.read_for(rows)), partition_by)

    def insert_absent(self, rows: DataFrame, batch: Batch | None = None) -> WrittenRows:
        """Insert rows whose id is not already in the table."""
        staged = self.stage_absent(rows)
        self.publish_append(staged.path, batch)
        return staged

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Upsert rows by id without reading the table."""
        self.publish_append(self.stage(rows, prefix=_CHANGES).path, batch)

    def replace_where(
        self, condition: Column, rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete rows matching ``condition`` and insert ``rows`` with absent ids, in one commit."""
        rows = checkpoint(rows) if self._is_large() else rows
        retained_df = self.read_for(rows).filter(~condition.eqNullSafe(True))
        staged = self.stage(anti_join_on_id(rows, retained_df))
        tombstone_path = self._new_folder(_CHANGES)
        self.read().filter(condition).select("id").hint("rebalance").write.parquet(
            tombstone_path
        )
        self._commit([*self._paths, tombstone_path, staged.path], batch)

    def compact(self) -> None:
        """Merge changes (into the base if large enough); if there are none, compact small writes."""
        base_paths, change_paths = self._base_and_changes()
        if not change_paths:
            super().compact()
        elif sum(map(self._size, change_paths)) >= FOLD_SHARE * sum(
            map(self._size, base_paths)
        ):
            self.replace(self.read().hint("rebalance"))
        elif len(change_paths) > 1:
            merged_path = self._new_folder(_CHANGES)
            last_per_id(
                self._in_order(change_paths), "order", self._values
            ).write.parquet(merged_path)
            self._commit([*base_paths, merged_path])

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.fieldNames() if name != "id"]

    def _is_large(self) -> bool:
        return is_large(self._read(self._paths))

    def _base_and_changes(self) -> tuple[list[str], list[str]]:
        base_paths = list(
            takewhile(lambda path: not basename(path).startswith(_CHANGES), self._paths)
        )
        return base_paths, self._paths[len(base_paths) :]

    def _in_order(self, paths: Sequence[str]) -> DataFrame:
        dfs = (
            self._read([path]).withColumn("order", F.lit(i))
            for i, path in enumerate(paths)
        )
        return reduce(DataFrame.unionByName, dfs)

    def _merged(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base_paths, change_paths = self._base_and_changes()
        base_df = filter_fn(self._read(base_paths))
        if not change_paths:
            return base_df
        changes_df = filter_fn(self._in_order(change_paths))
        latest_df = (
            last_per_id(changes_df, "order", self._values)
            if change_paths[1:]
            else changes_df
        )
        upserts_df = latest_df.filter(any_of(map(F.isnotnull, self._values))).drop(
            "order"
        )
        return (
            anti_join_on_id(base_df, changes_df).unionByName(upserts_df)
            if base_paths
            else upserts_df
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        # Column values are stored in the files themselves, so partition discovery is not needed.
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
