"""Queries that validate, rewrite and register the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.constraints import build_constraint_report, require_columns
from listing_lake.operators.statistics import compute_control_totals
from listing_lake.plans import maintenance
from listing_lake.schema import LISTING_COLUMNS
from listing_lake.settings import DEFAULT_TABLE_NAME
from listing_lake.sources import dataset
from listing_lake.workspace import scratch_folder

PREVIEW_QUERY = f"SELECT * FROM {DEFAULT_TABLE_NAME} ORDER BY id LIMIT 10"


def filter_table_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with the listings that pass the business filter and return it."""
    table = dataset.copy_stored_listings(spark, data_dir)
    maintenance.filter_in_place(table)
    return table.read()


def query_stored_table(
    spark: SparkSession, data_dir: str, statement: str = PREVIEW_QUERY
) -> DataFrame:
    """Publish the filtered listings, register the table by name and run a SQL statement on it."""
    table = dataset.copy_stored_listings(spark, data_dir)
    maintenance.filter_in_place(table)
    table.reopened().register(DEFAULT_TABLE_NAME)
    return spark.sql(statement)


def partition_table_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings partitioned by scraping month and return each month's control totals."""
    table = maintenance.get_monthly_table(
        spark, scratch_folder(spark, "listings-by-month")
    )
    maintenance.write_by_month(dataset.stored_listings(spark, data_dir), table)
    return compute_control_totals(table.read(), "month")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in the stored and staged tables."""
    stored_report_df, staged_report_df = (
        build_constraint_report(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in (
            ("stored_listings", dataset.stored_listings(spark, data_dir)),
            ("staged_listings", dataset.staged_listings(spark, data_dir)),
        )
    )
    return stored_report_df.union(staged_report_df)


def offers_in_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven listing columns from the staged rows by name; raise if any is missing."""
    return require_columns(dataset.staged_listings(spark, data_dir)).select(
        *LISTING_COLUMNS
    )
