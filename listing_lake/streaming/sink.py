"""An idempotent streaming sink that commits each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listing_lake.session import fitting_defaults
from listing_lake.sources.table import Batch, Table

COMPACT_EVERY_BATCHES = 100

PublishFn = Callable[[DataFrame, Batch], object]


def write_stream(
    stream_df: DataFrame,
    table: Table,
    publish: PublishFn,
    mode: str = "append",
    interval: str | None = None,
    side_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a ``for_each_batch`` query that calls ``publish`` only for uncommitted batches.

    ``publish`` must finish by committing to ``table`` with the given batch, so that a retry of that
    batch is detected and skipped. The checkpoint is stored under the table's location.
    Small files in ``table`` and any ``side_tables`` are compacted periodically.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(query_id, batch_id)
        if table.holds(batch):
            # Spark only commits a batch's state if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish(batch_df, batch)
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            for target in (table, *side_tables):
                target.compact()

    return for_each_batch(
        stream_df, process_batch, f"{table.location}/progress", mode, interval
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` at least once per micro-batch.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; without one it processes
    the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with fitting_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
            .start()
        )
