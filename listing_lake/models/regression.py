"""Fixed-effects least squares regression that scales to any number of groups.

Demeaning within groups eliminates the group intercepts (Frisch-Waugh-Lovell). This leaves a system
with one equation per feature, built from a single aggregation.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.workspace import checkpoint

# Features with within-group variance below this are treated as constant and get a zero slope.
_MIN_VARIANCE = 1e-13


class FixedEffectsFit(NamedTuple):
    """Feature slopes, each group's intercept (``level``) and ``rows``, and the total row count.

    Row counts are weighted.
    """

    slopes: dict[str, float]
    levels: DataFrame
    rows: int | float


def fit_fixed_effects(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: Column | None = None,
) -> FixedEffectsFit:
    """Fit ``target = level[keys] + slopes . features``, using minimum-norm slopes if not unique."""
    columns, weight = [*features, target], F.lit(1) if weight is None else weight
    pairs = list(combinations_with_replacement(range(len(columns)), 2))

    def weighted_mean(name: str) -> Column:
        return F.sum(weight * F.col(name)) / F.sum(weight)

    def weighted_cov(x_col: str, y_col: str) -> Column:
        product_cov = F.covar_pop(weight * F.col(x_col), y_col)
        return (
            product_cov - weighted_mean(x_col) * F.covar_pop(weight, y_col)
        ) / F.avg(weight)

    group_stats = checkpoint(
        df.groupBy(*keys).agg(
            F.sum(weight).alias("rows"),
            *(weighted_mean(name).alias(name) for name in columns),
            F.array(*(weighted_cov(columns[i], columns[j]) for i, j in pairs)).alias(
                "covariances"
            ),
        )
    )
    weighted_sums = [
        F.expr(f"sum(rows * covariances[{index}])") for index in range(len(pairs))
    ]
    total_weight, *moments = group_stats.agg(F.sum("rows"), *weighted_sums).first()

    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = (
            moment / total_weight if total_weight else 0
        )
    slopes = dict(
        zip(
            features,
            _solve_least_squares(covariance[:-1, :-1], covariance[:-1, -1]),
            strict=True,
        )
    )

    intercept = F.col(target) - sum(
        F.col(feature) * slope for feature, slope in slopes.items()
    )
    return FixedEffectsFit(
        slopes,
        group_stats.select(*keys, "rows", intercept.alias("level")),
        total_weight or 0,
    )


def _solve_least_squares(
    feature_covariance: np.ndarray, target_covariance: np.ndarray
) -> list[float]:
    eigenvalues, eigenvectors = np.linalg.eigh(feature_covariance)
    has_variance = eigenvalues > _MIN_VARIANCE * max(eigenvalues.max(), 1)
    eigenvectors = eigenvectors[:, has_variance]
    return (
        eigenvectors @ (eigenvectors.T @ target_covariance / eigenvalues[has_variance])
    ).tolist()
