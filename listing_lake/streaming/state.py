"""Stateful operators built on Spark's native streaming aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_DAY_ZERO = "0000-12-31"
# Spark evaluates a subquery once per batch, so all rows in a batch get the same random number. The
# built-in uuid() does not work here: in a subquery it reuses one seed for all batches of a run.
_BATCH_MARKER_SQL = (
    "(SELECT xxhash64(reflect('java.util.UUID', 'randomUUID')) FROM range(0, 1, 1, 1))"
)


def deduplicate_keep_first(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Emit each key's first row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` keeps an arbitrary row within a batch; this keeps the first by ``order_cols``
    and pre-aggregates hot keys before the shuffle. A key is new if it has appeared in only one
    batch. Batches are identified by a random marker, since timestamps can repeat.
    """
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        df.withColumn("batch_mark", F.expr(_BATCH_MARKER_SQL))
        .groupBy(*key_cols)
        .agg(
            first_row.alias("first"),
            (F.min("batch_mark") == F.max("batch_mark")).alias("is_new"),
        )
        .filter("is_new")
        .select(*key_cols, "first.*")
    )


def day_as_event_time(day: Column) -> Column:
    """Map a date to a synthetic event time where every day is 24 hours long and after the epoch.

    This keeps daylight saving from stretching gaps and all dates above Spark's initial watermark.
    """
    return F.timestamp_seconds(
        F.datediff(day, F.lit(_DAY_ZERO)).cast("bigint") * _SECONDS_PER_DAY
    )
