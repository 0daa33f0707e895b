"""Plausible unit-price bands per municipality, by sigma clipping of the log price.

Each iteration permanently drops prices more than ``sigmas`` standard deviations from the mean of
the remaining prices. Clipping converges when an iteration drops nothing.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.numbers import is_positive_finite
from listing_lake.operators.skew import Lookup, split_by_group_size
from listing_lake.schema import UNIT_PRICE
from listing_lake.workspace import checkpoint

MAX_PRICES_PER_TASK = 250_000

# Floating-point tolerance, so that identical prices (zero standard deviation) are not clipped.
_SLACK = 1e-9


def compute_sigma_clipped_bands(listings: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return each municipality's listing count before and after clipping, and its final band.

    Prices are pre-aggregated to value counts. A municipality with at most ``MAX_PRICES_PER_TASK``
    distinct prices is clipped in a single task; larger ones need one aggregation per iteration.
    """
    price_counts = checkpoint(
        listings.where(is_positive_finite(F.col(UNIT_PRICE)))
        .groupBy("municipality", F.ln(UNIT_PRICE).alias("x"))
        .agg(F.count("*").alias("copies"))
    )
    small_df, large_df = split_by_group_size(
        price_counts, ["municipality"], MAX_PRICES_PER_TASK
    )
    clipped = _clip_in_tasks(small_df, sigmas)
    if large_df is not None:
        clipped = clipped.unionByName(
            _clip_by_aggregation(checkpoint(large_df), sigmas)
        )
    mean = F.col("mean")
    half_width = F.col("deviation") * sigmas
    return clipped.select(
        "municipality",
        "listings",
        "kept",
        F.exp(mean - half_width).alias("band_low"),
        F.exp(mean + half_width).alias("band_high"),
    )


def _clip_in_tasks(price_counts: DataFrame, sigmas: float) -> DataFrame:
    def clip_group(x: np.ndarray, counts: np.ndarray) -> tuple[int, float, float]:
        while True:
            inlier_count = counts.sum()
            mean = (counts * x).sum() / inlier_count
            stddev = np.sqrt((counts * (x - mean) ** 2).sum() / inlier_count)
            is_inlier = np.abs(x - mean) <= sigmas * stddev + _SLACK
            if is_inlier.all():
                return inlier_count, mean, stddev
            x, counts = x[is_inlier], counts[is_inlier]

    @F.pandas_udf("kept bigint, mean double, deviation double")
    def clip_udf(x: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clip_group, x, counts), columns=["kept", "mean", "deviation"]
        )

    return (
        price_counts.groupBy("municipality")
        .agg(
            F.sum("copies").alias("listings"),
            F.collect_list(F.struct("x", "copies")).alias("all"),
        )
        .select(
            "municipality", "listings", clip_udf("all.x", "all.copies").alias("clipped")
        )
        .select("municipality", "listings", "clipped.*")
    )


def _clip_by_aggregation(price_counts: DataFrame, sigmas: float) -> DataFrame:
    """Clip large municipalities. Inliers always form an interval, so only its bounds are stored."""
    x, counts = F.col("x"), F.col("copies")
    initial_state = price_counts.groupBy("municipality").agg(
        F.sum(counts).alias("listings"),
        (F.sum(counts * x) / F.sum(counts)).alias("mean"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    state = Lookup(initial_state, ["municipality"])
    while True:
        state = Lookup(
            _run_clipping_pass(state.join_to(price_counts), sigmas), ["municipality"]
        )
        if state.values.where(~F.col("settled")).isEmpty():
            return state.values.select(
                "municipality", "listings", "kept", "mean", "deviation"
            )


def _run_clipping_pass(price_counts: DataFrame, sigmas: float) -> DataFrame:
    # Compute moments about the previous mean to avoid catastrophic cancellation.
    counts = F.col("copies")
    offset = F.col("x") - F.col("mean")
    shift = F.col("shift")
    moments = (
        price_counts.where(F.col("x").between(F.col("low"), F.col("high")))
        .groupBy("municipality", "listings", "mean")
        .agg(
            F.sum(counts).alias("kept"),
            (F.sum(counts * offset) / F.sum(counts)).alias("shift"),
            (F.sum(counts * offset * offset) / F.sum(counts)).alias("square"),
            F.min("x").alias("least"),
            F.max("x").alias("greatest"),
        )
    )
    mean = F.col("mean") + shift
    stddev = F.sqrt(F.greatest(F.col("square") - shift * shift, F.lit(0.0)))
    half_width = stddev * sigmas + _SLACK
    low = F.greatest("least", mean - half_width)
    high = F.least("greatest", mean + half_width)
    return moments.select(
        "municipality",
        "listings",
        "kept",
        mean.alias("mean"),
        stddev.alias("deviation"),
        low.alias("low"),
        high.alias("high"),
        ((low == F.col("least")) & (high == F.col("greatest"))).alias("settled"),
    )
