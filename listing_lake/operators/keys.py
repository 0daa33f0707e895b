"""Skew-resistant deduplication, joins and top-N selection by key."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.workspace import checkpoint

# Up to this many files, shuffling a table is cheaper than prefiltering it.
FEW_FILES = 256
# Ids are broadcast as 8-byte hashes, so capping their count bounds the broadcast size.
MAX_BROADCAST_IDS = 4_000_000


def first_per_id(
    rows: DataFrame, order: Column | str, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by id, keeping the row with the minimum ``order``.

    Returns the id and ``columns`` (all other columns by default). Uses an aggregation instead of a
    window, so partial aggregation reduces a hot id to one row per task before the shuffle.
    """
    return _aggregate_per_id(rows, F.min_by(_values_struct(rows, columns), order))


def first_per_id_with_count(
    rows: DataFrame, order: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Like ``first_per_id``, but also return each id's row count as ``count``."""
    return _aggregate_per_id(
        rows, F.min_by(_values_struct(rows, columns), order), count=F.count("*")
    )


def last_per_id(
    rows: DataFrame, order: Column | str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``first_per_id``, but keep the row with the maximum ``order``."""
    return _aggregate_per_id(rows, F.max_by(_values_struct(rows, columns), order))


def prefilter_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return a superset of the rows with the minimum non-null ``order`` per key.

    Before a shuffle, this reduces a hot key to one row per Arrow batch if ``order`` is unique.
    A task holds only that batch, whereas ``min_by`` of a struct would sort the task's whole input.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            min_values = groups.aggregate([(order, "min")])[f"{order}_min"]
            yield batch.filter(pc.is_in(batch[order], min_values, skip_nulls=True))

    return rows.mapInArrow(filter_batches, rows.schema)


def anti_join_on_id(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``stored``."""
    return rows.join(stored.select("id"), "id", "left_anti")


def is_large(stored: DataFrame) -> bool:
    """Return whether a table has enough files to benefit from ``build_batch_filter``.

    Files are counted in the JVM to avoid transferring their names to Python.
    """
    return len(stored._jdf.inputFiles()) > FEW_FILES


def build_batch_filter(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that prefilters stored rows to the batch's ids, allowing false positives.

    Before a join on id, this lets a small batch filter a large table at scan time, so the full
    table is never shuffled. The batch is read twice, so it should already be materialised.
    """
    if batch.count() > MAX_BROADCAST_IDS:
        return lambda stored: stored
    hashes = F.broadcast(batch.select(F.xxhash64("id").alias("id_hash")))
    return lambda stored: stored.join(
        hashes, F.xxhash64("id") == F.col("id_hash"), "left_semi"
    )


def filter_new_ids(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Like ``anti_join_on_id``, but prefilter ``stored`` if large. The batch is computed once."""
    if is_large(stored):
        batch = checkpoint(batch)
        stored = stored.transform(build_batch_filter(batch))
    return anti_join_on_id(batch, stored)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the rank
    limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    ranked = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("position") <= limit)


def _values_struct(rows: DataFrame, columns: Sequence[str]) -> Column:
    return F.struct(*(columns or rows.drop("id").columns))


def _aggregate_per_id(rows: DataFrame, row_agg: Column, **aggs: Column) -> DataFrame:
    aliased = (expr.alias(name) for name, expr in aggs.items())
    return (
        rows.groupBy("id")
        .agg(row_agg.alias("chosen"), *aliased)
        .select("id", "chosen.*", *aggs)
    )
