"""Queries that fit and apply the statistical models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.numbers import is_positive_finite
from listing_lake.models import (
    hedonic,
    price_index,
    segments,
    suspicion,
    type_classifier,
)
from listing_lake.models.price_estimator import train_price_model
from listing_lake.operators import conversion
from listing_lake.operators.filters import apply_business_filter
from listing_lake.queries.filtering import filter_listings
from listing_lake.schema import LISTING_COLUMNS
from listing_lake.sources import dataset
from listing_lake.workspace import checkpoint, scratch_folder

logger = logging.getLogger(__name__)


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hedonic price factors for size, type, time and municipality on the filtered listings."""
    return hedonic.fit_price_factors(
        conversion.filter_valid_dates(filter_listings(spark, data_dir))
    )


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index from filtered scrapes of listings seen in several quarters."""
    scrapes = apply_business_filter(
        conversion.get_dated_scrapes(dataset.raw_listings(spark, data_dir))
    )
    return price_index.repeat_listing_index(scrapes)


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price model, and estimate a price for every loadable staged row."""
    stored = dataset.stored_listings(spark, data_dir)
    model = train_price_model(stored, scratch_folder(spark, "price-model"))
    staged = conversion.filter_loadable(dataset.staged_listings(spark, data_dir))
    estimates = checkpoint(
        model.with_estimate(staged).select(
            "row_id", "price", "estimated_price", "living_area"
        )
    )
    errors = model.median_errors(estimates)
    logger.info(
        "Median error of the model: %s; of the baseline: %s",
        errors.model,
        errors.baseline,
    )
    return estimates.drop("living_area")


def classify_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict house or apartment for every scrape with a valid area, regardless of its given type."""
    classifier = type_classifier.train_type_classifier(
        dataset.stored_listings(spark, data_dir)
    )
    records = dataset.raw_listings(spark, data_dir).filter(
        is_positive_finite(F.col("living_area"))
    )
    given_type = F.col("property_type").alias("given_type")
    predictions = checkpoint(
        classifier.predict(records).select(
            "seq", given_type, "predicted_type", "house_probability"
        )
    )
    error_rate = type_classifier.error_rate(predictions, "given_type")
    logger.info("Error rate on records with a known type: %s", error_rate)
    return predictions


def segment_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five market segments, ranked by ascending price."""
    return segments.segment_markets(filter_listings(spark, data_dir))


def score_suspicious_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid scrapes by price and area anomaly score, using the stored listings as a baseline."""
    stored = dataset.stored_listings(spark, data_dir)
    model = train_price_model(stored, scratch_folder(spark, "price-model"))
    baseline_stats = suspicion.compute_baseline_stats(stored, model)
    scrapes = conversion.convert_records(dataset.raw_listings(spark, data_dir))
    scored = checkpoint(baseline_stats.score(scrapes.select("seq", *LISTING_COLUMNS)))
    return scored.orderBy(F.desc("score"), "seq")
