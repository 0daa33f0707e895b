"""Split ordered rows into evenly sized range buckets so that none is too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.skew import Lookup

# With more buckets, the error in the approximate boundaries would approach the bucket size.
_MOST_STRETCHES = 2000
# Up to this many boundaries, compiled comparisons are faster than an interpreted binary search.
_FEW_CUTS = 16


def compute_range_boundaries(
    rows: DataFrame, order: Column | str, num_buckets: int
) -> list:
    """Return sorted ``order`` values that split the rows into about ``num_buckets`` equal parts."""
    if num_buckets < 2:
        return []
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    (boundaries,) = rows.agg(F.percentile_approx(order, probabilities)).first()
    return sorted(set(boundaries or ()))


def range_bucket_index(value: Column, boundaries: Sequence) -> Column:
    """Count the ascending ``boundaries`` below ``value``, using binary search for long lists."""
    if len(boundaries) <= _FEW_CUTS:
        return sum(
            ((value > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        is_below = F.try_element_at(F.lit(list(boundaries)), index + stride) < value
        return F.when(is_below, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def with_previous(
    rows: DataFrame, value: str, name: str, initial: DataFrame
) -> DataFrame:
    """Add column ``name`` with the lag of ``value`` per id, ordered by ``seq``.

    An id's first row takes its value from ``initial``, which must have at most one row per id.

    The input is scanned more than once. Hot ids are split by their unique ``seq`` into as many
    range buckets as there are shuffle partitions. The lag is computed within each bucket, seeded
    with the last value of the preceding bucket.
    """
    bucketed, is_hot_id = _split_hot_ids(rows)
    across_buckets = Window.partitionBy("id").orderBy("stretch")
    seed_rows = (
        bucketed.filter(is_hot_id)
        .groupBy("id", "stretch")
        .agg(F.max_by(value, "seq").alias(value))
        .union(initial.filter(is_hot_id).select("id", F.lit(-1), value))
        .select("id", F.lead("stretch").over(across_buckets).alias("stretch"), value)
        .filter(F.isnotnull("stretch"))
        .union(initial.filter(~is_hot_id).select("id", F.lit(0), value))
    )
    # Seed rows have a null seq, so they sort first in their bucket.
    within_bucket = Window.partitionBy("id", "stretch").orderBy("seq")
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, F.lag(value).over(within_bucket))
        .filter(F.isnotnull("seq"))
        .drop("stretch")
    )


def with_nearest(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``nearest_<name>`` for each column, forward-filled per id in ``seq`` order.

    Leading nulls are backward-filled. Hot ids are split into range buckets as in ``with_previous``.
    """
    bucketed, is_hot_id = _split_hot_ids(rows)
    within_bucket = Window.partitionBy("id", "stretch").orderBy("seq")
    across_buckets = Window.partitionBy("id").orderBy("stretch")
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    first_last_aggs = []
    cross_bucket_fills = {}
    filled_cols = []
    for name in columns:
        non_null_seq = F.when(F.isnotnull(name), F.col("seq"))
        first_col = f"first_{name}"
        last_col = f"last_{name}"
        first_last_aggs += [
            F.min_by(name, non_null_seq).alias(first_col),
            F.max_by(name, non_null_seq).alias(last_col),
        ]
        cross_bucket_fills[last_col] = F.last(last_col, True).over(
            across_buckets.rowsBetween(Window.unboundedPreceding, -1)
        )
        cross_bucket_fills[first_col] = F.first(first_col, True).over(
            across_buckets.rowsBetween(*full_frame)
        )
        forward_fill = F.last(name, True).over(
            within_bucket.rowsBetween(Window.unboundedPreceding, 0)
        )
        backward_fill = F.first(name, True).over(within_bucket.rowsBetween(*full_frame))
        filled_cols.append(
            F.coalesce(forward_fill, last_col, backward_fill, first_col).alias(
                f"nearest_{name}"
            )
        )

    fill_values = (
        bucketed.filter(is_hot_id)
        .groupBy("id", "stretch")
        .agg(*first_last_aggs)
        .withColumns(cross_bucket_fills)
    )
    return (
        Lookup(fill_values, ["id", "stretch"])
        .join_to(bucketed, "left")
        .select(*rows.columns, *filled_cols)
    )


def _split_hot_ids(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows with a ``stretch`` bucket index (0 if not hot) and a hot id predicate."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions, _MOST_STRETCHES)
    (hot_ids,) = rows.freqItems(["id"], support=0.5 / num_buckets).first()
    is_hot_id = F.col("id").isin(hot_ids)
    bucket = range_bucket_index(
        F.col("seq"),
        compute_range_boundaries(rows.filter(is_hot_id), "seq", num_buckets),
    )
    return rows.withColumn("stretch", F.when(is_hot_id, bucket).otherwise(0)), is_hot_id
