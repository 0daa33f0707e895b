"""Readers for a data directory's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.schema import LISTING_SCHEMA, RAW_SCHEMA
from listing_lake.sources.feed_files import ALL_FILES_OPTIONS, restore_feed
from listing_lake.sources.files import Folder
from listing_lake.sources.listing_table import ListingTable
from listing_lake.workspace import scratch_folder, temporary_folder

Kind = TypeVar("Kind", bound=ListingTable)

FEED_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
FILTER_SETTINGS_SCHEMA = (
    "setting_name string, min_price_per_sqm double, max_price_per_sqm double, "
    "valid_property_types array<string>, min_date string"
)
# Incrementally loaded tables have one directory per batch, exposed as this partition column.
BATCH_COLUMN = "batch"

# Parquet scan parallelism is limited by the row group size and Spark's minimum split size, even
# though a much smaller amount of compressed text justifies its own task.
_ROW_GROUP_BYTES = 128 * 2**20
_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def raw_listings(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Read decoded, unvalidated scrapes with their unique sequence number and feed date.

    Parsing is expensive, so ``spread`` repartitions a table that is too small for Spark to split.
    """
    path = table_path(data_dir, "raw_listings")
    raw_df = _read(spark, path, RAW_SCHEMA)
    return repartition_if_underparallelized(raw_df, path, "seq") if spread else raw_df


def stream_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw scrapes as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(RAW_SCHEMA).options(**ALL_FILES_OPTIONS)
    return reader.parquet(table_path(data_dir, "raw_listings"))


def feed_lines(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Read the JSON Lines archive, one row per line; ``line_id`` gives the order within a file."""
    path = table_path(data_dir, "feed_lines")
    lines_df = _read(spark, path, FEED_LINES_SCHEMA)
    return (
        repartition_if_underparallelized(lines_df, path, "line_id")
        if spread
        else lines_df
    )


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read converted rows staged for loading, with their unique ``row_id`` and their ``load_date``.

    The schema is inferred from the files so that a missing column fails the load instead of being
    filled with nulls.
    """
    return spark.read.parquet(table_path(data_dir, "staged_listings"))


def stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed table produced by previous loads, with no business filter applied."""
    return _read(spark, table_path(data_dir, "stored_listings"), LISTING_SCHEMA)


def filter_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named parameter sets for the business filter."""
    return _read(spark, table_path(data_dir, "filter_settings"), FILTER_SETTINGS_SCHEMA)


@contextmanager
def restored_feed(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing the archived lines restored as JSON Lines files."""
    with temporary_folder(spark, "feed") as temp_dir:
        restore_feed(feed_lines(spark, data_dir, spread=False), f"{temp_dir}/files")
        yield f"{temp_dir}/files"


def copy_stored_listings(
    spark: SparkSession, data_dir: str, table_class: type[Kind] = ListingTable
) -> Kind:
    """Create a scratch table initialized from the stored listings."""
    table = table_class(spark, scratch_folder(spark, "listings"))
    table.start_from(table_path(data_dir, "stored_listings"))
    return table


def table_name(name: str) -> str:
    """Return a table's file or directory name within the data directory."""
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table."""
    return f"{data_dir}/{table_name(name)}"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)


def repartition_if_underparallelized(
    df: DataFrame, path: str, unique_key: str
) -> DataFrame:
    """Repartition a small table if its scan would use less than half the target parallelism."""
    spark = df.sparkSession
    size_bytes = Folder(spark, path).total_bytes()
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    min_partitions = target_partitions / 2
    if size_bytes // _ROW_GROUP_BYTES + 1 >= min_partitions:
        return df
    if (
        size_bytes // _SPLIT_BYTES + 1 >= min_partitions
        and _count_non_empty_splits(df) >= min_partitions
    ):
        return df
    return df.repartition(target_partitions, unique_key)


def _count_non_empty_splits(df: DataFrame) -> int:
    """Count a scan's non-empty partitions without reading any columns."""
    return df.select(F.spark_partition_id()).distinct().count()
