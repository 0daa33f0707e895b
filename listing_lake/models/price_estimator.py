"""A persisted model that estimates price from municipality, property type, area and scraping date.

Log unit price is the sum of an intercept, municipality and property type effects, and linear terms
for log area and time. Effects are shrunk towards zero for small groups and are zero for categories
not seen in training.
"""

import math
import sys
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.columns import explode_metrics
from listing_lake.functions.dates import calendar_date
from listing_lake.functions.numbers import clamp, is_positive_finite, rounded_quantiles
from listing_lake.functions.text import normalize_name
from listing_lake.models.hedonic import years_since
from listing_lake.models.regression import fit_fixed_effects
from listing_lake.operators.skew import Lookup
from listing_lake.schema import UNIT_PRICE
from listing_lake.sources.table import Table

_MODEL_SCHEMA = "kind string, name string, value double"

# A listing gets half weight when its unit price differs from its market's median by this factor.
_HALF_WEIGHT_FACTOR = 2
# Shrinkage strength: the number of zero-effect pseudo-observations added to each group.
_PRIOR_LISTINGS = 0.5
# Limits how far the time trend is extrapolated past the training dates.
_MAX_EXTRAPOLATION_YEARS = 1.0


@dataclass(frozen=True)
class _FeatureBounds:
    """Feature bounds and medians from the training data. Out-of-range inputs are clamped."""

    median_unit_price: float
    least_ln_area: float
    greatest_ln_area: float
    first_year: float
    median_year: float
    last_year: float

    def features(self) -> dict[str, Column]:
        years = F.coalesce(_scraping_date_in_years(), F.lit(self.median_year))
        return {
            "ln_area": clamp(
                F.ln("living_area"), self.least_ln_area, self.greatest_ln_area
            ),
            "years": clamp(
                years, self.first_year, self.last_year + _MAX_EXTRAPOLATION_YEARS
            ),
        }


class MedianErrors(NamedTuple):
    """Median ``abs(estimate / price - 1)`` for the model and a constant unit price baseline."""

    model: float | None
    baseline: float | None


class PriceModel:
    """A trained price model loaded from a table location."""

    def __init__(self, spark: SparkSession, location: str):
        table = Table(spark, location, _MODEL_SCHEMA)
        kind = F.col("kind")
        if not table.version:
            raise FileNotFoundError(f"no price model is stored at {location}")
        model_df = table.read()
        params = model_df.filter(kind.isin("range", "coefficient")).collect()
        self._ranges = _FeatureBounds(
            **{p.name: p.value for p in params if p.kind == "range"}
        )
        self._coefficients = {
            p.name: p.value for p in params if p.kind == "coefficient"
        }
        self._effects = {
            key: Lookup(
                model_df.filter(kind == key).drop(kind).toDF(key, f"{key}_effect"),
                [key],
            )
            for key in _names()
        }

    def with_estimate(self, listings: DataFrame) -> DataFrame:
        """Add ``estimated_price``, which is finite and positive for any positive area."""
        df = listings.withColumns(_names())
        ln_unit_price = F.lit(self._coefficients["base"])
        for name, feature in self._ranges.features().items():
            ln_unit_price += feature * self._coefficients[name]
        for key, effects in self._effects.items():
            df = effects.join_to(df, "left")
            ln_unit_price += F.coalesce(f"{key}_effect", F.lit(0.0))
        estimate = F.exp(ln_unit_price) * F.col("living_area")
        clamped_estimate = clamp(estimate, sys.float_info.min, sys.float_info.max)
        return df.select(*listings.columns, clamped_estimate.alias("estimated_price"))

    def median_errors(self, predictions: DataFrame) -> MedianErrors:
        """Return median relative errors for the model and baseline (area * median unit price)."""
        baseline = F.col("living_area") * self._ranges.median_unit_price
        estimates = (F.col("estimated_price"), baseline)
        errors = [
            F.percentile_approx(F.abs(col / F.col("price") - 1), 0.5)
            for col in estimates
        ]
        return MedianErrors(*predictions.agg(*errors).first())


def train_price_model(listings: DataFrame, location: str) -> PriceModel:
    """Train on listings with a positive, finite unit price and area, and save the model.

    Some prices are parsed incorrectly, so outliers within each market are down-weighted.
    """
    valid_df = listings.filter(
        is_positive_finite(F.col(UNIT_PRICE)) & is_positive_finite(F.col("living_area"))
    )
    bounds = _compute_feature_bounds(valid_df)
    features = bounds.features()
    ln_median = math.log(bounds.median_unit_price)
    training_df = valid_df.withColumns(
        {**_names(), **features, "target": F.ln(UNIT_PRICE)}
    )
    training_df = _with_robust_weight(training_df, ln_median)
    fit = fit_fixed_effects(
        training_df, list(_names()), list(features), "target", F.col("weight")
    )
    (base,) = fit.levels.agg(
        F.coalesce(_weighted_mean(F.col("level")), F.lit(ln_median))
    ).first()

    spark = listings.sparkSession
    one_row = spark.range(1, numPartitions=1)
    model_df = (
        _fit_place_and_type_effects(
            fit.levels.withColumn("level", F.col("level") - base)
        )
        .union(one_row.select(F.lit("range"), explode_metrics(asdict(bounds))))
        .union(
            one_row.select(
                F.lit("coefficient"), explode_metrics({"base": base, **fit.slopes})
            )
        )
    )
    Table(spark, location, _MODEL_SCHEMA).replace(model_df)
    return PriceModel(spark, location)


def _names() -> dict[str, Column]:
    return {
        "place": normalize_name(F.col("municipality")),
        "type": normalize_name(F.col("property_type")),
    }


def _scraping_date_in_years() -> Column:
    return years_since(calendar_date(F.col("scraping_date")))


def _compute_feature_bounds(listings: DataFrame) -> _FeatureBounds:
    ln_median, ln_areas, years = listings.agg(
        rounded_quantiles(F.ln(UNIT_PRICE), [0.5])[0],
        rounded_quantiles(F.ln("living_area"), [0.005, 0.995]),
        rounded_quantiles(_scraping_date_in_years(), [0.01, 0.5, 0.99]),
    ).first()
    return _FeatureBounds(
        math.exp(ln_median or 0), *(ln_areas or [0.0] * 2), *(years or [0.0] * 3)
    )


def _with_robust_weight(df: DataFrame, global_median: float) -> DataFrame:
    """Add a ``weight`` that decreases as ``target`` deviates from its place and type's median.

    The median of one or two listings may itself be wrong, so it is shrunk towards the global one.
    """
    group_weight = F.count("*") ** 2 / (F.count("*") ** 2 + 2)
    smoothed_median = (
        group_weight * rounded_quantiles(F.col("target"), [0.5])[0]
        + (1 - group_weight) * global_median
    )
    market_medians = Lookup(
        df.groupBy(*_names()).agg(smoothed_median.alias("usual")), list(_names())
    )
    distance = (F.col("target") - F.col("usual")) / math.log(_HALF_WEIGHT_FACTOR)
    return market_medians.join_to(df).withColumn("weight", 1 / (1 + distance**4))


def _fit_place_and_type_effects(intercepts: DataFrame) -> DataFrame:
    """Decompose the group intercepts into additive property type and municipality effects."""
    type_effect = _weighted_mean(F.col("level"), _PRIOR_LISTINGS).alias("value")
    type_effects = Lookup(intercepts.groupBy("type").agg(type_effect), ["type"])
    place_effect = _weighted_mean(F.col("level") - F.col("value"), _PRIOR_LISTINGS)
    place_effects = type_effects.join_to(intercepts).groupBy("place").agg(place_effect)
    return (
        type_effects.values.select(F.lit("type"), "*")
        .union(place_effects.select(F.lit("place"), "*"))
        .toDF("kind", "name", "value")
    )


def _weighted_mean(value: Column, prior_weight: float = 0) -> Column:
    return F.sum(value * F.col("rows")) / (F.sum("rows") + prior_weight)
