"""Run NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.arrays import run_start_mask, lengths_to_offsets
from listing_lake.llm.expressions import sanitized_text

SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string array into slices that exceed ``target_bytes`` by at most one string."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(offsets // target_bytes)).tolist()
    return [slice(*bounds) for bounds in pairwise([*boundaries, len(values)])]


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_columns: str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to slices of ``text`` and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    _set_default_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not rerun it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        sanitized_text(), *extra_columns
    )


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batch slices with about ``target_bytes`` of data in ``column``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[column], target_bytes):
                yield from func(batch[row_slice])

    return map_batches(df, apply, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of small Arrow batches."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_group_shards(
    df: DataFrame,
    group_key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    rows_per_shard: int,
) -> DataFrame:
    """Apply ``func`` to shards of about ``rows_per_shard`` rows without splitting any group.

    Intended for many small groups, where the overhead of one call per group would dominate. The
    caller must bound the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            group_starts = np.flatnonzero(run_start_mask(batch[group_key].to_numpy()))
            shard_starts = group_starts[
                run_start_mask(group_starts // rows_per_shard)
            ].tolist()
            yield from (func(batch[start:end]) for start, end in pairwise(shard_starts))
            carryover = [batch[start:] for start in shard_starts[-1:]]
        yield from map(func, carryover)

    return (
        df.repartition(group_key)
        .sortWithinPartitions(group_key)
        .mapInArrow(apply, schema)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at twice the slice size to limit buffering, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)
