"""Exact quantiles of positive, finite values in groups of any size.

Spark's ``percentile`` holds a whole group in one task's memory. This module uses a fine-grained
histogram to find the bucket of each target rank, then sorts only those buckets' distinct values.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.columns import any_of
from listing_lake.operators.skew import Lookup

# Buckets have equal width on a log scale, each covering a relative range of about 0.4%.
_BUCKETS_PER_LOG_UNIT = 256


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's row count ``n`` and a column with the value at each named rank.

    Ranks are 1-based in ascending order and are given as expressions over the column ``n``.
    """
    bucket_keys = [*keys, "bucket"]
    bucketed = df.withColumn("bucket", F.floor(F.ln(value_col) * _BUCKETS_PER_LOG_UNIT))
    target_buckets = Lookup(
        _buckets_with_ranks(bucketed, keys, ranks.values()), bucket_keys
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    rank_aggs = [
        F.min(F.when(F.col("last_rank") >= rank, F.col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        target_buckets.join_to(bucketed)
        .groupBy(*bucket_keys, "n", "before", value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("last_rank", F.col("before") + cumulative_count)
        .groupBy(*keys, "n")
        .agg(*rank_aggs)
    )


def interpolated_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's row count ``n`` and named quantiles, using linear interpolation."""
    ranks, quantiles = {}, []
    for name, probability in probabilities.items():
        position = (F.col("n") - 1) * probability + 1
        ranks[f"{name}_below"], ranks[f"{name}_above"] = F.floor(position), F.ceil(
            position
        )
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        quantiles.append((lower + (upper - lower) * (position % 1)).alias(name))
    return values_at_ranks(df, keys, value_col, ranks).select(*keys, "n", *quantiles)


def _buckets_with_ranks(
    df: DataFrame, keys: Sequence[str], ranks: Iterable[Column]
) -> DataFrame:
    """Return the buckets that contain any of the target ranks.

    ``n`` is the group's row count and ``before`` is the number of its rows in preceding buckets.
    """
    by_bucket = Window.partitionBy(*keys).orderBy("bucket")
    whole_group = by_bucket.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = F.col("before")
    bucket_size = F.col("size")
    return (
        df.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("size"))
        .withColumn("before", F.sum(bucket_size).over(by_bucket) - bucket_size)
        .withColumn("n", F.sum(bucket_size).over(whole_group))
        .filter(any_of((rank - rank_offset).between(1, bucket_size) for rank in ranks))
        .drop("size")
    )
