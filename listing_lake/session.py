"""Spark session tuning and concurrency helpers. These affect performance only, not results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from listing_lake.workspace import is_local

Result = TypeVar("Result")

_SETTINGS = {
    # Clean up unreferenced checkpoints so they do not accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The next two settings let job steps and streaming micro-batches reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Streaming state has one entry per listing, so clusters store it off-heap in RocksDB.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Local files are cheap to open and already have checksums, and Hadoop's default local rename
# spawns several subprocesses.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
# Spark never coalesces state partitions or file listing tasks, and both defaults suit a cluster.
_ONE_PER_LOCAL_CORE = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def session_builder() -> SparkSession.Builder:
    """Return a preconfigured session builder. The caller sets the master and resources."""
    return SparkSession.builder.appName("listing-lake").config(map=_SETTINGS)


@contextmanager
def fitting_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset configs while reading feed files or starting a stream."""
    parallelism_defaults = dict.fromkeys(
        _ONE_PER_LOCAL_CORE, spark.sparkContext.defaultParallelism
    )
    defaults = (
        _LOCAL_DEFAULTS | parallelism_defaults if is_local(spark) else _CLUSTER_DEFAULTS
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to make use of idle cores.

    Their Spark jobs inherit the caller's job group. All steps finish before any error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
