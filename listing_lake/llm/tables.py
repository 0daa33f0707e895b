"""Readers for the text tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.sources.dataset import repartition_if_underparallelized, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus, whose columns are ``DOCUMENT_COLUMNS``."""
    path = table_path(data_dir, "documents")
    return repartition_if_underparallelized(spark.read.parquet(path), path, "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    path = table_path(data_dir, "pages")
    return repartition_if_underparallelized(spark.read.parquet(path), path, "page_id")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` (0 or 1) for labelled documents outside the holdout set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~held_out()).select("doc_id", "toxic")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held out from training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
