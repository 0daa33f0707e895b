"""Rounding and range checks for doubles that may be NaN or infinite."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this value, adjacent doubles differ by more than 1.
_LARGEST_EXACT_INTEGER = 2.0**53


def round_cents(value: Column) -> Column:
    """Round the exact binary value to two decimals, ties to even, like Python's ``round``.

    Spark's ``round`` and ``bround`` use a double's shortest decimal representation, so they round
    2.675 (really 2.67499...) to 2.68, and one cent can move a listing in or out of the price
    range. The floating-point error from multiplying by 100 only matters when the product ends in
    .5. Splitting the value into high and low parts recovers that error exactly to break the tie.
    """
    cents = value * 100
    rounded_cents = F.rint(cents)
    high_part = value.cast("float").cast("double")
    rounding_error = (high_part * 100 - cents) + (value - high_part) * 100
    return (
        F.when(F.abs(cents) >= _LARGEST_EXACT_INTEGER, value)
        .when(
            F.abs(cents - rounded_cents) == 0.5,
            F.rint(cents + F.signum(rounding_error) / 2) / 100,
        )
        .otherwise(rounded_cents / 100)
    )


def round_mean_deterministically(mean: Column) -> Column:
    """Round a mean to two decimals, independent of summation order.

    Summation order affects the low-order bits, which could flip the rounding at a half cent.
    """
    return round_cents(F.round(mean, 9))


def is_positive(value: Column) -> Column:
    """Check whether a value is positive, excluding NaN, which Spark orders above every number."""
    return (value > 0) & ~F.isnan(value)


def is_positive_finite(value: Column) -> Column:
    """Check whether a value is positive and neither infinite nor NaN."""
    return (value > 0) & (value < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Null maps to ``low`` and NaN to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def rounded_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate values in a narrow range, such as logarithms, into quantiles to three decimals.

    The aggregation buffer holds one count per rounded value. Unlike ``percentile_approx``, the
    result is independent of row order and partitioning, so models built on it are reproducible.
    """
    scaled_quantiles = F.percentile(F.rint(value * 1000), list(probabilities))
    return F.transform(scaled_quantiles, lambda quantile: quantile / 1000)
