"""The listings table, keyed by id."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.constraints import ConstraintError, enforce_constraints
from listing_lake.schema import LISTING_SCHEMA
from listing_lake.sources.keyed_table import KeyedTable
from listing_lake.sources.table import Batch, WrittenRows


class ListingTable(KeyedTable):
    """A table with the seven listing columns. Rejects writes containing duplicate ids or nulls."""

    COLUMNS = LISTING_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, self.COLUMNS)

    def reopened(self) -> "ListingTable":
        """Return a new instance of the table at its latest committed version."""
        return type(self)(self.spark, self.location)

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = (), prefix: str = ""
    ) -> WrittenRows:
        """Write rows and enforce constraints on the written data, without publishing it."""
        staged = super().stage(rows, partition_by, prefix)
        return replace(staged, count=enforce_constraints(staged.rows))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> WrittenRows:
        """Append rows; raise ``ConstraintError`` if any of their ids already exist in the table."""
        staged = self.stage(rows)
        if conflict_count := staged.rows.join(
            self.read_for(staged.rows), "id", "left_semi"
        ).count():
            raise ConstraintError(f"{conflict_count} ids are stored already")
        self.publish_append(staged.path, batch)
        return staged
