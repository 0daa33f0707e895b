"""Anomaly scoring for scrapes, using the stored listings as a baseline.

The score combines two robust z-scores: price relative to the model's estimate, and area relative
to the typical area for the property type. This catches prices that are within the fixed price band
but are outliers for their municipality.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.numbers import clamp, is_positive_finite, rounded_quantiles
from listing_lake.functions.text import normalize_name
from listing_lake.models.price_estimator import PriceModel
from listing_lake.operators.skew import Lookup

ANOMALY_SCORE_THRESHOLD = 5.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread of log prices and areas, in case all baseline values are equal.
_MIN_SPREAD = 0.05
# The listing count at which per-type and global area statistics are weighted equally.
_PRIOR_LISTINGS = 10
# Caps z-scores so that an infinite price still gets a finite score.
_MAX_DEVIATION = 1e6


@dataclass(frozen=True)
class BaselineStats:
    """The centre and spread of log price errors, global log areas and log areas per type."""

    model: PriceModel
    price_error: tuple[float, float]
    area: tuple[float, float]
    area_by_type: Lookup

    def score(
        self, listings: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
    ) -> DataFrame:
        """Add the ``estimated_price``, ``score``, ``suspicious`` and ``main_cause`` columns."""
        df = self.area_by_type.join_to(
            _with_normalized_type(self.model.with_estimate(listings)), "left"
        )
        centre, spread = (
            F.coalesce(name, F.lit(global_value))
            for name, global_value in zip(("centre", "spread"), self.area, strict=True)
        )
        df = df.withColumns(
            {
                "price_deviation": _clamped_z_score(
                    _log_price_error(), *self.price_error
                ),
                "area_deviation": _clamped_z_score(F.ln("living_area"), centre, spread),
            }
        )
        price_z_score = F.col("price_deviation")
        area_z_score = F.col("area_deviation")
        # An incorrect area also distorts the price estimate, so area causes take precedence.
        cause = (
            F.when(area_z_score >= threshold, "area_too_large")
            .when(area_z_score <= -threshold, "area_too_small")
            .when(price_z_score > 0, "price_too_high")
            .otherwise("price_too_low")
        )
        score = F.hypot(price_z_score, area_z_score)
        return df.select(
            *listings.columns,
            "estimated_price",
            score.alias("score"),
            (score >= threshold).alias("suspicious"),
            F.when(score >= threshold, cause).alias("main_cause"),
        )


def compute_baseline_stats(listings: DataFrame, model: PriceModel) -> BaselineStats:
    """Compute baseline statistics, using quartiles for robustness to parsing errors."""
    valid_df = listings.filter(
        is_positive_finite(F.col("price")) & is_positive_finite(F.col("living_area"))
    )
    area_stats = _median_and_spread(F.ln("living_area"))
    global_stats = (
        model.with_estimate(valid_df)
        .agg(_median_and_spread(_log_price_error()), area_stats)
        .first()
    )
    weight = F.count("*") / (F.count("*") + _PRIOR_LISTINGS)
    smoothed_stats = (
        (weight * area_stats[name] + (1 - weight) * global_value).alias(name)
        for name, global_value in global_stats[1].asDict().items()
    )
    type_stats = _with_normalized_type(valid_df).groupBy("type").agg(*smoothed_stats)
    return BaselineStats(
        model,
        tuple(global_stats[0]),
        tuple(global_stats[1]),
        Lookup(type_stats, ["type"]),
    )


def _with_normalized_type(listings: DataFrame) -> DataFrame:
    return listings.withColumn("type", normalize_name(F.col("property_type")))


def _log_price_error() -> Column:
    return F.ln("price") - F.ln("estimated_price")


def _median_and_spread(value: Column) -> Column:
    quartiles = rounded_quantiles(value, [0.25, 0.5, 0.75])
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return F.struct(
        F.coalesce(quartiles[1], F.lit(0.0)).alias("centre"), spread.alias("spread")
    )


def _clamped_z_score(
    value: Column, centre: Column | float, spread: Column | float
) -> Column:
    return clamp((value - centre) / spread, -_MAX_DEVIATION, _MAX_DEVIATION)
