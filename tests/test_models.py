"""Tests of the models against brute-force least-squares fits and on unseen data."""

import math
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from listing_lake.models import (
    hedonic,
    price_index,
    segments,
    suspicion,
    type_classifier,
)
from listing_lake.models.price_estimator import PriceModel, train_price_model
from listing_lake.operators.conversion import get_dated_scrapes, filter_valid_dates
from listing_lake.queries import models
from listing_lake.queries.common_sql import (
    LOADABLE_CTE,
    PASSES_FILTER,
    FILTERED_CTES,
    SCRAPES_CTES,
)
from listing_lake.schema import UNIT_PRICE
from listing_lake.sources import dataset
from tests.builders import listings, scrapes, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def stored(spark, data_dirs):
    return dataset.stored_listings(spark, data_dirs["medium"])


@pytest.fixture(scope="module")
def price_model(spark, stored, tmp_path_factory):
    """Train and save a price model, then reload it as a downstream job would."""
    model_path = str(tmp_path_factory.mktemp("model"))
    train_price_model(stored, model_path)
    return PriceModel(spark, model_path)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_price_factors_match_least_squares_with_municipality_dummies(
    spark, data_dirs, data
):
    train_pdf = run_sql(
        f"""
        WITH {FILTERED_CTES}
        SELECT municipality, ln(price) AS target, ln(living_area) AS ln_area,
            (property_type = 'house')::DOUBLE AS house, (day - DATE '2020-03-05') / 365.25 AS years
        FROM passing_dated WHERE isfinite(price) AND isfinite(living_area)
        """,
        data_dirs[data],
    ).df()
    features = train_pdf[["ln_area", "house", "years"]]
    dummies = pd.get_dummies(train_pdf.municipality)
    factors = np.exp(
        np.linalg.lstsq(np.hstack([features, dummies]), train_pdf.target)[0]
    ).tolist()
    labels = [("slope", name, len(train_pdf)) for name in features]
    labels += [("municipality", name, int(dummies[name].sum())) for name in dummies]
    expected = [(*label, factor) for label, factor in zip(labels, factors, strict=True)]
    factors_df = models.fit_price_model(spark, data_dirs[data])
    assert_same_rows(
        factors_df.select("kind", "name", "listings", "factor").collect(), expected
    )


def test_rank_deficient_fit_reproduces_prices(spark):
    house = {"property_type": "house", "living_area": 200.0, "price": 800_000.0}
    factors_df = hedonic.fit_price_factors(
        filter_valid_dates(listings(spark, {}, {}, {}, house))
    )
    factors = dict(values(factors_df, "name", "factor"))
    area_slope = math.log(factors["ln_area"])
    assert factors["years"] == pytest.approx(1)
    assert factors["Bern"] * 100**area_slope == pytest.approx(500_000)
    assert factors["Bern"] * 200**area_slope * factors["house"] == pytest.approx(
        800_000
    )


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_price_index_matches_least_squares_with_one_equation_per_pair(
    spark, data_dirs, data
):
    pairs_pdf = run_sql(
        f"""
        WITH {SCRAPES_CTES}
        SELECT year(day) || '-Q' || quarter(day) AS later, lag(later) OVER by_id AS earlier,
            ln(price / lag(price) OVER by_id) AS log_ratio
        FROM dated WHERE {PASSES_FILTER}
        WINDOW by_id AS (PARTITION BY id ORDER BY day, seq) QUALIFY earlier <> later
        """,
        data_dirs[data],
    ).df()
    quarters = sorted({*pairs_pdf.earlier, *pairs_pdf.later})
    design = np.array(
        [1 * (pairs_pdf.later == q) - 1 * (pairs_pdf.earlier == q) for q in quarters]
    ).T
    index = 100 * np.exp([0, *np.linalg.lstsq(design[:, 1:], pairs_pdf.log_ratio)[0]])
    expected = zip(
        quarters, index.tolist(), abs(design).sum(axis=0).tolist(), strict=True
    )
    assert_same_rows(
        models.repeat_listing_index(spark, data_dirs[data]).collect(), expected
    )


def test_price_index_excludes_quarters_disconnected_from_base(spark):
    raw_df = scrapes(
        spark,
        {"scraping_date": "2021-01-05"},
        {"scraping_date": "2021-08-05", "raw_price": "550 000"},
        {"id": "b", "scraping_date": "2021-05-05"},
        {"id": "b", "scraping_date": "2022-05-05"},
    )
    index_df = price_index.repeat_listing_index(get_dated_scrapes(raw_df))
    assert_same_rows(index_df.collect(), [("2021-Q1", 100.0, 1), ("2021-Q3", 110.0, 1)])


def test_estimates_for_unseen_rows_beat_median_unit_price_baseline(spark, data_dirs):
    baseline_pdf = run_sql(
        f"""
        WITH {LOADABLE_CTE}
        SELECT row_id, living_area * (SELECT median({UNIT_PRICE}) FROM stored_listings) AS flat
        FROM loadable
        """,
        data_dirs["medium"],
    ).df()
    estimates_pdf = models.estimate_prices(spark, data_dirs["medium"]).toPandas()
    joined_pdf = baseline_pdf.merge(estimates_pdf, on="row_id", validate="1:1")
    assert len(joined_pdf) == len(baseline_pdf) == len(estimates_pdf)
    relative_errors = (
        joined_pdf[["estimated_price", "flat"]].div(joined_pdf.price, axis=0) - 1
    )
    model_error, baseline_error = relative_errors.abs().median()
    assert model_error <= 0.55 * baseline_error


def test_estimates_are_finite_and_independent_of_listed_price(spark, price_model):
    edge_cases = [
        {"municipality": "never seen", "property_type": ""},
        {"scraping_date": "unknown"},
        {"scraping_date": "9999-12-31"},
        {"living_area": math.inf},
        {"living_area": 5e-324},
    ]
    estimates = values(
        price_model.with_estimate(listings(spark, *edge_cases)), "estimated_price"
    )
    assert (
        len(estimates) == len(edge_cases)
        and 0 < estimates[0] < estimates[-1] <= sys.float_info.max
    )
    same_features_df = price_model.with_estimate(
        listings(spark, {}, {"price": 1.0, UNIT_PRICE: 0.01})
    )
    assert len(set(values(same_features_df, "estimated_price"))) == 1


def test_training_does_not_depend_on_partitioning(stored, price_model, tmp_path):
    retrained = train_price_model(stored.repartition(7, "id"), str(tmp_path))
    assert_same_rows(
        *(model.with_estimate(stored).collect() for model in (price_model, retrained))
    )


def test_model_distinguishes_cheap_municipality_from_misparsed_prices(spark, tmp_path):
    def make_rows(municipality, unit_price, count):
        prices = [unit_price * (0.9 + 0.05 * ((n + 2) % 5)) for n in range(count)]
        return [
            {"municipality": municipality, "price": 100 * p, UNIT_PRICE: p}
            for p in prices
        ]

    valid_rows = make_rows("Bern", 5000, 900) + make_rows("Cheap", 550, 100)
    stored_df = listings(
        spark, *valid_rows, *make_rows("Bern", 5, 30), *make_rows("Hamlet", 5, 1)
    )
    model = train_price_model(stored_df, str(tmp_path))
    scored_df = suspicion.compute_baseline_stats(stored_df, model).score(stored_df)
    estimates = dict(values(scored_df, "municipality", "estimated_price"))
    assert estimates == pytest.approx(
        {"Bern": 500_000, "Cheap": 55_000, "Hamlet": 400_000}, 0.05
    )
    assert values(scored_df.where("suspicious"), "id") == [
        f"n{n}" for n in range(1000, 1031)
    ]


def test_scores_change_smoothly_with_property_type_sample_size(spark, price_model):
    sizes = range(27, 33)
    garages = [
        {"property_type": f"box {n}", "living_area": 15.0}
        for n in sizes
        for _ in range(n)
    ]
    baseline = suspicion.compute_baseline_stats(
        listings(spark, *[{}] * 1000, *garages), price_model
    )
    score_by_type = dict(
        values(baseline.score(listings(spark, *garages)), "property_type", "score")
    )
    scores = np.array([score_by_type[f"box {n}"] for n in sizes])
    assert np.abs(scores[1:] / scores[:-1] - 1).max() < 0.05


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PriceModel(spark, str(tmp_path))


def test_classifier_beats_majority_class_baseline(spark, data_dirs):
    predictions_pdf = models.classify_property_type(
        spark, data_dirs["medium"]
    ).toPandas()
    labelled_pdf = predictions_pdf[
        predictions_pdf.given_type.isin(["apartment", "house"])
    ]
    error_count = (labelled_pdf.given_type != labelled_pdf.predicted_type).sum()
    assert error_count <= 0.45 * labelled_pdf.given_type.value_counts().min()


def test_all_rows_with_valid_area_are_classified_from_input_features_only(
    spark, data_dirs
):
    statement = "FROM raw_listings WHERE living_area > 0 AND isfinite(living_area)"
    raw_pdf = run_sql(statement, data_dirs["odd"]).df()
    predictions_pdf = models.classify_property_type(spark, data_dirs["odd"]).toPandas()
    joined_pdf = raw_pdf.merge(predictions_pdf, on="seq", validate="1:1")
    assert len(joined_pdf) == len(raw_pdf) == len(predictions_pdf)
    assert joined_pdf.house_probability.between(0, 1).all()
    assert (
        (joined_pdf.house_probability >= 0.5) == (joined_pdf.predicted_type == "house")
    ).all()
    by_features = joined_pdf.groupby(
        ["living_area", "raw_price", "municipality"], dropna=False
    )
    assert by_features.house_probability.nunique().max() == 1


def test_classifier_trained_only_on_houses_predicts_house(spark):
    houses_df = listings(spark, *[{"property_type": "house"}] * 3)
    predictions_df = type_classifier.train_type_classifier(houses_df).predict(
        scrapes(spark, {})
    )
    assert type_classifier.error_rate(predictions_df) == 1


@pytest.mark.parametrize("data", ["medium", "large"])
def test_segments_have_low_variance_and_are_numbered_by_price(spark, data_dirs, data):
    markets_pdf = run_sql(
        f"""
        WITH {FILTERED_CTES}
        SELECT municipality, count(*) AS listings, avg(ln({UNIT_PRICE})) AS level,
            avg(ln(living_area)) AS size, avg((property_type = 'house')::INT) AS houses
        FROM passing GROUP BY municipality HAVING listings >= 5
        """,
        data_dirs[data],
    ).df()
    segments_pdf = models.segment_municipalities(spark, data_dirs[data]).toPandas()
    joined_pdf = markets_pdf.merge(
        segments_pdf, on=["municipality", "listings"], validate="1:1"
    )
    assert len(joined_pdf) == len(markets_pdf) == len(segments_pdf)

    features = joined_pdf[["level", "size", "houses"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    by_segment = scaled_features.groupby(joined_pdf.segment)
    assert list(by_segment["level"].mean().sort_values().index) == [1, 2, 3, 4, 5]
    assert (
        (scaled_features - by_segment.transform("mean")) ** 2
    ).to_numpy().mean() <= 0.42


def test_segment_count_does_not_exceed_distinct_feature_vectors(spark):
    unit_prices = {"a": 9000.0, "b": 1000.0, "c": 9000.0, "d": 3000.0}
    rows = [
        {"municipality": name, UNIT_PRICE: price} for name, price in unit_prices.items()
    ]
    segments_df = segments.segment_markets(
        listings(spark, *rows * 5, {"municipality": "too small"})
    )
    assert dict(values(segments_df, "municipality", "segment")) == {
        "a": 3,
        "b": 1,
        "c": 3,
        "d": 2,
    }


@pytest.mark.parametrize("places", [1, 2, 5, 6])
def test_segment_count_matches_municipality_count_up_to_limit(spark, places):
    rows = [
        {"municipality": str(n), UNIT_PRICE: 1000.0 * (n + 1)} for n in range(places)
    ]
    rows_with_area = [{**row, "living_area": row[UNIT_PRICE] / 10} for row in rows]
    segments_df = segments.segment_markets(listings(spark, *rows_with_area * 5))
    assert set(values(segments_df, "segment")) == set(range(1, min(places, 5) + 1))


def test_all_segments_are_populated_when_kmeans_leaves_empty_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda _: [np.zeros(3), np.full(3, 99.0)]
    )
    rows = [
        {"municipality": str(number), UNIT_PRICE: 1000.0 + number**4}
        for number in range(7)
    ]
    segments_df = segments.segment_markets(listings(spark, *rows * 5))
    segments_by_price = [
        segment for _, segment in values(segments_df, "municipality", "segment")
    ]
    assert segments_by_price == sorted(segments_by_price) and set(
        segments_by_price
    ) == {1, 2, 3, 4, 5}


def test_misparsed_prices_and_areas_are_flagged_with_cause(spark, stored, price_model):
    cases = {
        None: {"price": 600_000.0},
        "price_too_low": {"price": 60_000.0},
        "price_too_high": {"price": math.inf},
        "area_too_large": {"living_area": 10_000.0},
        "area_too_small": {"living_area": 3.5, "property_type": "never seen"},
    }
    scored_df = suspicion.compute_baseline_stats(stored, price_model).score(
        listings(spark, *cases.values())
    )
    actual = [row[1:] for row in values(scored_df, "id", "main_cause", "suspicious")]
    assert actual == [(cause, cause is not None) for cause in cases]


def test_scrapes_with_misparsed_separators_are_flagged_as_suspicious(spark, data_dirs):
    # The price parser truncates prices that use a comma or apostrophe as the thousands separator.
    labels_pdf = run_sql(
        rf"""
        WITH {SCRAPES_CTES}
        SELECT seq, regexp_matches(raw_price, '^\d+[,'']\d\d\d') AS misread FROM valid
        """,
        data_dirs["medium"],
    ).df()
    scored_pdf = models.score_suspicious_listings(spark, data_dirs["medium"]).toPandas()
    assert (
        len(scored_pdf) == len(labels_pdf) and scored_pdf.score.is_monotonic_decreasing
    )
    flag_rates = (
        scored_pdf.merge(labels_pdf, on="seq").groupby("misread").suspicious.mean()
    )
    assert flag_rates[True] > 0.98 and flag_rates[False] < 0.03


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.estimate_prices, "estimated_price"),
        (models.score_suspicious_listings, "score"),
    ],
)
def test_models_trained_on_edge_cases_return_finite_results(
    spark, data_dirs, query, column
):
    results = values(query(spark, data_dirs["odd"]), column)
    assert results and all(map(math.isfinite, results))
