"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

A sketch counts values in geometrically growing buckets, so the relative error of any quantile is at
most ``RELATIVE_ACCURACY``. Sketches merge by summing counts, so the result is independent of how
the data is partitioned. See Masson, Rim and Lee, "DDSketch" (2019).
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.01
# Values at or below this threshold are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of the non-null values per key, with ``bucket`` and ``count`` columns."""
    bucket_idx = F.ceil(
        F.log(value / MIN_INDEXABLE_VALUE) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    bucket = (
        F.when(value > MIN_INDEXABLE_VALUE, bucket_idx).otherwise(0).alias("bucket")
    )
    return df.filter(F.isnotnull(value)).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or separate partitions into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def bucket_value() -> Column:
    """Return the representative value of a ``bucket``."""
    estimate = (
        MIN_INDEXABLE_VALUE
        * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    return F.when(F.col("bucket") > 0, estimate).otherwise(0.0)


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and one quantile column per entry in ``probabilities``.

    Each quantile is the smallest bucket value whose cumulative fraction reaches the probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = bucket_value()
    buckets = merge(sketches, keys).withColumn("reached", cdf)
    quantile_cols = (
        F.min(F.when(buckets.reached >= p, value)).alias(name)
        for name, p in probabilities.items()
    )
    return buckets.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
