"""Approximate aggregations over the raw feed, each computed in a single scan."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators import sketches
from listing_lake.operators.conversion import convert_records
from listing_lake.sources import dataset
from listing_lake.sources.table import Table
from listing_lake.workspace import scratch_folder


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly id sketches and use them to estimate distinct id counts per period."""
    sketches_df = sketches.build_monthly_id_sketches(
        dataset.raw_listings(spark, data_dir, spread=False)
    )
    table = Table(
        spark, scratch_folder(spark, "id-sketches"), sketches_df.schema.toDDL()
    )
    table.replace(sketches_df)
    return sketches.estimate_distinct_ids(table.read())


def approx_unit_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit-price percentiles of valid records per property type, to tune the price band."""
    return sketches.estimate_unit_price_percentiles(
        convert_records(dataset.raw_listings(spark, data_dir))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids, municipalities and raw prices occur in at least 0.5% of feed records."""
    records_df = dataset.raw_listings(spark, data_dir)
    return sketches.estimate_frequent_values(
        records_df, ["id", "municipality", "raw_price"]
    )
