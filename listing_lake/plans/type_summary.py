"""Statistics by property type, updated incrementally from each load's inserted rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.plans.ledger import LoadLedger
from listing_lake.schema import UNIT_PRICE
from listing_lake.sources.table import Batch, Table

_WRITER_ID = "type_summary"
_SCHEMA = (
    "number int, property_type string, count bigint, price_sum double, area_sum double, "
    "unit_price_sum double, min_price_per_sqm double, max_price_per_sqm double"
)
# The function that merges partial aggregates for each column.
_MERGE_FUNCTIONS = {
    "count": F.sum,
    "price_sum": F.sum,
    "area_sum": F.sum,
    "unit_price_sum": F.sum,
    "min_price_per_sqm": F.min,
    "max_price_per_sqm": F.max,
}


class TypeSummary:
    """Aggregate snapshots of a ledger's table after each load. Only first use scans the table."""

    def __init__(self, ledger: LoadLedger):
        self._ledger = ledger
        self._states = Table(
            ledger.table.spark, f"{ledger.table.location}/type_summary", _SCHEMA
        )
        if not self._states.version:
            initial_df = _summarize(
                ledger.table.read().withColumn("number", F.lit(len(ledger)))
            )
            self._states.append(initial_df, Batch(_WRITER_ID, len(ledger)))

    def catch_up(self) -> None:
        """Append a snapshot for each load completed since the last call."""
        last_processed = self._states.last_batch(_WRITER_ID).number
        latest_load = len(self._ledger)
        if last_processed == latest_load:
            return
        load_number = F.col("number")
        increments_df = _summarize(self._ledger.inserted_rows(after=last_processed))
        partials_df = (
            self._states.read()
            .filter(load_number == last_processed)
            .union(increments_df)
        )
        # A few rows can explode into many snapshots, so Spark must not coalesce them into one task.
        num_partitions = self._states.spark.sparkContext.defaultParallelism
        partials_df = partials_df.repartition(num_partitions, "property_type")
        window = Window.partitionBy("property_type").orderBy(load_number)
        running_aggs = [
            merge(name).over(window).alias(name)
            for name, merge in _MERGE_FUNCTIONS.items()
        ]
        # Forward-fill each property type's aggregates until the next load that inserts that type.
        valid_until = F.coalesce(
            F.lead(load_number).over(window) - 1, F.lit(latest_load)
        )
        snapshots_df = partials_df.select(
            "property_type", load_number, valid_until.alias("until"), *running_aggs
        ).withColumn("number", F.explode(F.sequence(load_number, "until")))
        self._states.append(
            snapshots_df.filter(load_number > last_processed),
            Batch(_WRITER_ID, latest_load),
        )

    def read(self) -> DataFrame:
        """Return the count, unrounded means and unit-price range per load date and property type."""

        def mean(sum_column: str) -> Column:
            return F.col(sum_column) / F.col("count")

        return (
            self._states.read()
            .join(self._ledger.read(), "number")
            .select(
                "load_date",
                "property_type",
                "count",
                mean("price_sum").alias("avg_price"),
                mean("area_sum").alias("avg_area"),
                mean("unit_price_sum").alias("avg_price_per_sqm"),
                "min_price_per_sqm",
                "max_price_per_sqm",
            )
        )


def _summarize(listings_df: DataFrame) -> DataFrame:
    return listings_df.groupBy("number", "property_type").agg(
        F.count("*").alias("count"),
        F.sum("price").alias("price_sum"),
        F.sum("living_area").alias("area_sum"),
        F.sum(UNIT_PRICE).alias("unit_price_sum"),
        F.min(UNIT_PRICE).alias("min_price_per_sqm"),
        F.max(UNIT_PRICE).alias("max_price_per_sqm"),
    )
