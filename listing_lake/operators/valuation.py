"""Estimate listing prices from earlier comparables without a pairwise self-join."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.skew import salted_join
from listing_lake.operators.trends import rolling_sum
from listing_lake.schema import MARKET_KEYS, UNIT_PRICE

_CELL_KEYS = (*MARKET_KEYS, "whole_area", "day_no")

# Wider blocks mean fewer copies of each cell, but more running sums per copy.
_AREAS_PER_BLOCK = 10


def value_from_comparables(
    listings: DataFrame, max_age_days: int = 365, area_tolerance: int = 10
) -> DataFrame:
    """Return each listing's comparable count, estimated price and actual-to-estimated price ratio.

    Listings must have a valid ``day``. Comparables have the same municipality and type, are 1 to
    ``max_age_days`` days older, and differ by at most ``area_tolerance`` whole square metres.

    Listings with the same market, day and truncated area share their comparables, so they are
    pre-aggregated into one cell. The cost scales with the number of cells, and each window
    partition holds only a few rows per calendar day.
    """
    area = F.col("living_area")
    bucketed = listings.withColumns(
        {"whole_area": area - area % 1, "day_no": F.unix_date("day")}
    )
    cells = bucketed.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("listings"), F.sum(UNIT_PRICE).alias("total")
    )
    comparable_totals = _aggregate_comparables(cells, max_age_days, area_tolerance)
    estimated_price = F.col("total") / F.col("comparables") * area
    return salted_join(
        bucketed.select(*_CELL_KEYS, "id", "price", area),
        comparable_totals,
        _CELL_KEYS,
        "left",
    ).select(
        "id",
        F.coalesce("comparables", F.lit(0)).alias("comparables"),
        estimated_price.alias("estimated_price"),
        F.try_divide("price", estimated_price).alias("price_ratio"),
    )


def _aggregate_comparables(
    cells: DataFrame, max_age_days: int, area_tolerance: int
) -> DataFrame:
    """Compute the count and unit price sum of each cell's comparables, dropping cells with none.

    A single pass over a block's days computes a rolling sum for each area in the block. Each cell
    that belongs to the block then selects the sum for its own area.
    """
    block_offset = F.col("place")
    by_day = Window.partitionBy(*MARKET_KEYS, "block").orderBy("day_no")
    area_conditions = [
        block_offset.between(
            target_offset - area_tolerance, target_offset + area_tolerance
        )
        for target_offset in range(_AREAS_PER_BLOCK)
    ]

    def sum_comparables(value: Column) -> Column:
        terms = (F.when(condition, value) for condition in area_conditions)
        sums = (rolling_sum(term, by_day, max_age_days, 1) for term in terms)
        return F.get(F.array(*sums), block_offset)

    return (
        _replicate_to_blocks(cells, area_tolerance)
        .select(
            *_CELL_KEYS,
            sum_comparables(F.col("listings")).alias("comparables"),
            sum_comparables(F.col("total")).alias("total"),
        )
        .filter(F.col("comparables") > 0)
    )


def _replicate_to_blocks(cells: DataFrame, area_tolerance: int) -> DataFrame:
    """Replicate each cell to every area ``block`` in range, with its block offset as ``place``."""
    max_shift = math.ceil(area_tolerance / _AREAS_PER_BLOCK) * _AREAS_PER_BLOCK
    source_offset = F.col("whole_area") % _AREAS_PER_BLOCK
    shift = F.col("shift")
    source_block = F.col("whole_area") - source_offset
    shifts = list(range(-max_shift, max_shift + 1, _AREAS_PER_BLOCK))
    return (
        cells.withColumn("shift", F.explode(F.lit(shifts)))
        # For extremely large areas, skip neighbouring blocks that double precision cannot resolve.
        .filter((source_block + shift) - source_block == shift).withColumns(
            {
                "block": source_block + shift,
                "place": (source_offset - shift).cast("int"),
            }
        )
    )
