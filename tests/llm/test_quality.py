"""Test quality metrics, quantile sketches and outlier thresholds.

Metrics are checked against brute force, sketches against exact quantiles, and thresholds
against handwritten cases.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_lake.llm import quality, quantile_sketch, queries
from tests.llm import brute_force, texts

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_metrics_and_threshold_boundaries_match_brute_force(spark):
    rng = random.Random(7)
    boundary_texts = [texts.prose(1, 49), texts.prose(1, 50)]
    boundary_texts += ["a " * repeats + texts.prose(2, 30) for repeats in (30, 31)]
    fuzz_texts = [
        "".join(rng.choices("ab# \n\n\r\xa0", k=rng.randrange(90))) for _ in range(200)
    ]
    corpus = [*boundary_texts, *texts.EDGE_CASE_TEXTS, *fuzz_texts]
    actual = texts.collect_sorted_by_id(
        quality.apply_quality_rules(texts.documents(spark, corpus)), *BASE_COLUMNS
    )
    assert actual == list(map(brute_force.base_measures, corpus))
    assert [failed for *_, failed in actual[:4]] == [True, False, False, True]


def test_merged_sketches_approximate_exact_quantiles(spark):
    values = [0.0] * 100 + np.random.default_rng(8).lognormal(0, 3, 900).tolist()
    df = spark.createDataFrame(
        [("k", i % 7, value) for i, value in enumerate([*values, None])]
    )
    sketches_df = quantile_sketch.sketch(
        df.toDF("key", "part", "x"), ["key", "part"], F.col("x")
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    _, count, *actual = quantile_sketch.estimate_quantiles(
        sketches_df, ["key"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 1000 and actual == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ACCURACY
    )


def test_quality_thresholds_adapt_to_source(spark):
    def make_table_text(seed):
        return texts.prose(seed).replace(" ", " | ", 40)

    doc_specs = [("web", texts.prose)] * 900 + [("tables", make_table_text)] * 150
    doc_specs += [
        ("web", make_table_text),
        ("tiny", make_table_text),
        (None, texts.prose),
    ]
    corpus = [make_text(i) for i, (_, make_text) in enumerate(doc_specs)]
    docs = texts.documents(spark, corpus, source=[source for source, _ in doc_specs])
    failed_df = quality.apply_quality_rules(docs).where("not kept")
    assert texts.collect_sorted_by_id(failed_df, "source", "failed_rules") == [
        ("web", ["symbols", "letterless"]),
        ("tiny", ["symbols", "letterless"]),
    ]
    assert (
        texts.collect_sorted_by_id(quality.drop_low_quality(docs), "text")
        == corpus[:-3] + corpus[-1:]
    )


def test_thresholds_use_tail_quantiles_when_iqr_is_zero_and_are_robust_to_outliers(
    spark,
):
    def make_repetitive_text(seed, percent):
        repeated_text = texts.prose(-seed - 1, percent // 2, "bcdfgy")
        return f"{repeated_text} {texts.prose(seed, 100 - percent)} {repeated_text}"

    doc_specs = (
        [("web", 0)] * 900
        + [("web", 6)] * 50
        + [("songs", 0)] * 90
        + [("songs", 30)] * 10
    )
    doc_specs += [("web", 90)] * 50 + [("songs", 40), ("web", 40)]
    corpus = [
        make_repetitive_text(i, percent) for i, (_, percent) in enumerate(doc_specs)
    ]
    docs = texts.documents(spark, corpus, source=[source for source, _ in doc_specs])
    failed_rules = texts.collect_sorted_by_id(
        quality.apply_quality_rules(docs), "failed_rules"
    )
    assert failed_rules[-2:] == [[], ["repetition"]]
    assert failed_rules[:-2] == [[]] * 1050 + [["repetition"]] * 50


def test_query_matches_brute_force_metrics_and_quality_labels(spark, data_dirs):
    result_df = queries.quality_verdicts(spark, data_dirs["medium"])
    corpus = texts.read_table_columns(data_dirs["medium"], "documents")["text"]
    assert texts.collect_sorted_by_id(result_df, *BASE_COLUMNS) == list(
        map(brute_force.base_measures, corpus)
    )
    labels_df = spark.read.parquet(f"{data_dirs['medium']}/labels.parquet")
    labeled = result_df.where("not base_failed").join(labels_df, "doc_id").toPandas()
    assert (labeled.kept == (labeled.quality == 1)).mean() >= 0.98
