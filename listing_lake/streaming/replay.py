"""Replay archived data through a streaming job, for example to backfill its output.

The archive is split into a few chunks (deliveries), which are moved to an input directory one at a
time. After each, the job runs until caught up, so every later run resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listing_lake.operators.sequences import (
    range_bucket_index,
    compute_range_boundaries,
)
from listing_lake.session import fitting_defaults
from listing_lake.sources.feed_files import ALL_FILES_OPTIONS, restore_feed, stream_feed
from listing_lake.sources.files import Folder
from listing_lake.workspace import temporary_folder

DELIVERIES = 3

# Each delivery is read once, by more tasks than wrote it, so favor cheap writes and small splits.
_DELIVERY_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.enable.dictionary": False,
}

Job = Callable[[DataFrame], StreamingQuery]


def replay_rows(
    rows: DataFrame, order: str, *jobs: Job, deliveries: int = DELIVERIES
) -> None:
    """Stream rows to each job in ascending ranges of ``order``, a non-null number or date column."""
    spark = rows.sparkSession
    delivery_id = range_bucket_index(
        F.col(order), compute_range_boundaries(rows, order, deliveries)
    )
    writer = rows.withColumn("delivery", delivery_id).write.partitionBy("delivery")
    reader = spark.readStream.schema(rows.schema).options(**ALL_FILES_OPTIONS)
    with temporary_folder(spark, "replay") as temp_dir:
        writer.options(**_DELIVERY_OPTIONS).parquet(f"{temp_dir}/packed")
        _run_deliveries(Folder(spark, temp_dir), deliveries, reader.parquet, jobs)


def replay_feed(lines_df: DataFrame, *jobs: Job, deliveries: int = DELIVERIES) -> None:
    """Stream archived feed lines to each job as JSON Lines files, ordered by file name."""
    spark = lines_df.sparkSession
    delivery_id = range_bucket_index(
        F.col("file_name"), _compute_file_boundaries(lines_df, deliveries)
    )
    bucketed_df = lines_df.withColumn("delivery", delivery_id)
    with temporary_folder(spark, "replay") as temp_dir:
        restore_feed(bucketed_df, f"{temp_dir}/packed", ["delivery"])
        _run_deliveries(
            Folder(spark, temp_dir),
            deliveries,
            lambda path: stream_feed(spark, path),
            jobs,
        )


def _compute_file_boundaries(lines_df: DataFrame, num_buckets: int) -> list[str]:
    """Return names that split the files into equal buckets. The window has one row per file."""
    bucket = F.ntile(num_buckets).over(Window.orderBy("file_name"))
    files_df = lines_df.select("file_name").distinct().withColumn("part", bucket)
    upper_bounds = files_df.groupBy("part").agg(F.max("file_name")).collect()
    return [name for _, name in sorted(upper_bounds)[:-1]]


def _run_deliveries(
    folder: Folder,
    deliveries: int,
    watch: Callable[[str], DataFrame],
    jobs: Sequence[Job],
) -> None:
    folder.make("inbox")
    stream = watch(f"{folder.url}/inbox")
    with fitting_defaults(stream.sparkSession):
        for delivery_id in range(deliveries):
            if folder.has(partition_path := f"packed/delivery={delivery_id}"):
                folder.rename(partition_path, f"inbox/{delivery_id}")
                _run_to_end(jobs, stream)


def _run_to_end(jobs: Sequence[Job], stream: DataFrame) -> None:
    queries = []
    try:
        queries.extend(start_job(stream) for start_job in jobs)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
