"""Storage for intermediate results that tolerates executor loss.

Use ``cached`` or ``temporary_folder`` for data that can be cleaned up when the job ends. Use
``checkpoint`` or ``scratch_folder`` for data that a returned DataFrame still depends on.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources.files import Folder

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoints: WeakSet[DataFrame] = WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    A cluster must name one. A local session without one gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_root(spark))
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return Folder(spark, shared_root(spark)).temporary(purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, unless already checkpointed."""
    if rows not in _checkpoints:
        shared_root(rows.sparkSession)
        _checkpoints.add(rows := rows.checkpoint())
    return rows


def staged(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet under ``folder`` and read it back.

    Unlike a checkpoint, the result supports column pruning. Upstream shuffle files are no longer
    needed, so Spark deletes them immediately, which reduces peak disk usage in long jobs.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    original_value = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, original_value)
    return spark.read.schema(rows.schema).parquet(path)


def _temporary_root(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="listing-lake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
