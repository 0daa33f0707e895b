"""Hedonic regression of asking price on area, property type, time and municipality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import explode_metrics
from listing_lake.functions.numbers import is_positive_finite
from listing_lake.models.regression import fit_fixed_effects
from listing_lake.settings import DEFAULT_FILTER

_DAYS_PER_YEAR = 365.25


def years_since(day: Column, origin: str = DEFAULT_FILTER.min_date) -> Column:
    """Return the fractional years from ``origin`` to ``day``."""
    return F.datediff(day, F.lit(origin)) / _DAYS_PER_YEAR


def fit_price_factors(listings: DataFrame) -> DataFrame:
    """Fit ``ln(price) = level[municipality] + a * ln(area) + b * house + c * years``.

    Expects listings with a valid ``day`` and drops those without a positive, finite price and area.
    Returns one row per coefficient, expressed as a multiplicative price ``factor``.
    """
    is_valid = is_positive_finite(F.col("price")) & is_positive_finite(
        F.col("living_area")
    )
    training_df = listings.filter(is_valid).select(
        "municipality",
        F.ln("price").alias("ln_price"),
        F.ln("living_area").alias("ln_area"),
        (F.col("property_type") == "house").cast("double").alias("house"),
        years_since(F.col("day")).alias("years"),
    )
    fit = fit_fixed_effects(
        training_df, ["municipality"], ["ln_area", "house", "years"], "ln_price"
    )
    slopes = listings.sparkSession.range(1, numPartitions=1).select(
        F.lit("slope"), explode_metrics(fit.slopes), F.lit(fit.rows)
    )
    intercepts = fit.levels.select(
        F.lit("municipality"), "municipality", "level", "rows"
    )
    return (
        intercepts.union(slopes)
        .toDF("kind", "name", "factor", "listings")
        .withColumn("factor", F.exp("factor"))
    )
