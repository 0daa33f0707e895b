"""Classify houses and apartments with logistic regression on area, price and municipality."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.numbers import clamp
from listing_lake.functions.text import normalize_name
from listing_lake.operators.conversion import with_price
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint

_CLASSES = ("apartment", "house")

# Clamp areas and unit prices to plausible ranges so that parsing errors cannot dominate the fit.
_TYPICAL_AREA, _AREA_FACTOR = 120, 8
_LN_UNIT_PRICE_RANGE = (math.log(100), math.log(100_000))
# A unit price beyond this factor of its municipality's average is treated as uninformative.
_MAX_PRICE_RATIO = 3
# Pseudo-count for smoothing each municipality's house share towards the global share.
_PRIOR_LISTINGS = 10


@dataclass(frozen=True)
class TypeClassifier:
    """A trained classifier: municipality statistics, the global house share and fitted weights."""

    places: Lookup
    house_share: float
    intercept: float
    weights: list[float]

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``house_probability`` and ``predicted_type`` to records with a valid area.

        The raw price and the municipality may be null, unparseable or unseen in training.
        """
        df = self.places.join_to(
            _with_normalized_municipality(with_price(records)), "left"
        )
        features = _build_features(self.house_share, F.col("houses"), F.col("homes"))
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        probability = 1 / (1 + F.exp(-sum(terms, self.intercept)))
        predicted_type = F.when(F.col("house_probability") >= 0.5, "house").otherwise(
            "apartment"
        )
        return df.select(
            *records.columns, probability.alias("house_probability")
        ).withColumn("predicted_type", predicted_type)


def train_type_classifier(listings: DataFrame) -> TypeClassifier:
    """Train on listings whose property type is exactly ``apartment`` or ``house``.

    Properties listed under multiple ids are deduplicated.
    """
    label = F.col("label")
    labelled_df = checkpoint(
        _with_normalized_municipality(
            listings.filter(F.col("property_type").isin(*_CLASSES))
        )
        .withColumn("label", (F.col("property_type") == "house").cast("double"))
        .select("place", "price", "living_area", label)
        .distinct()
    )
    place_stats = labelled_df.groupBy("place").agg(
        F.sum(label).alias("houses"),
        F.count("*").alias("homes"),
        F.avg(clamp(_ln_unit_price(), *_LN_UNIT_PRICE_RANGE)).alias("price_level"),
    )
    places = Lookup(place_stats, ["place"])
    house_count, total_count = (
        total or 0 for total in places.values.groupBy().sum("houses", "homes").first()
    )
    house_share = (house_count + 0.5) / (total_count + 1)

    # Use a leave-one-out house share per municipality to avoid target leakage.
    features = _build_features(house_share, F.col("houses") - label, F.col("homes") - 1)
    if house_count in (0, total_count):
        return TypeClassifier(
            places,
            house_share,
            math.log(house_share / (1 - house_share)),
            [0.0] * len(features),
        )
    training_df = places.join_to(labelled_df).select(
        label, array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(training_df)
    return TypeClassifier(
        places, house_share, model.intercept, model.coefficients.toArray().tolist()
    )


def error_rate(
    predictions: DataFrame, label_col: str = "property_type"
) -> float | None:
    """Return the misclassification rate for records labelled as an apartment or a house."""
    label = F.col(label_col)
    is_misclassified = (label != F.col("predicted_type")).cast("double")
    return (
        predictions.filter(label.isin(*_CLASSES))
        .agg(F.avg(is_misclassified))
        .first()[0]
    )


def _with_normalized_municipality(df: DataFrame) -> DataFrame:
    return df.withColumn("place", normalize_name(F.col("municipality")))


def _ln_unit_price() -> Column:
    return F.ln(F.try_divide("price", "living_area"))


def _build_features(
    house_share: float, house_count: Column, total_count: Column
) -> list[Column]:
    ln_area_bound = math.log(_AREA_FACTOR)
    ln_area_ratio = clamp(
        F.ln(F.col("living_area") / _TYPICAL_AREA), -ln_area_bound, ln_area_bound
    )
    ln_price_ratio = _ln_unit_price() - F.col("price_level")
    smoothed_share = F.coalesce(
        (house_count + house_share * _PRIOR_LISTINGS) / (total_count + _PRIOR_LISTINGS),
        F.lit(house_share),
    )
    return [
        ln_area_ratio,
        clamp(ln_area_ratio, -ln_area_bound / 3, ln_area_bound / 3),
        F.when(
            F.abs(ln_price_ratio) <= math.log(_MAX_PRICE_RATIO), ln_price_ratio
        ).otherwise(0.0),
        F.ln(smoothed_share / (1 - smoothed_share)),
    ]
