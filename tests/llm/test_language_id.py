"""Test character models against the Kneser-Ney recursion, and language ID on held-out data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from listing_lake.llm import queries
from listing_lake.llm.kneser_ney import DISCOUNT, build_models, extract_ngrams
from listing_lake.llm.language_id import fit_languages, identify_languages
from tests.llm import texts


def decode_ngrams(ngrams):
    return [int(ngram).to_bytes(8, "big").decode("utf-16-be") for ngram in ngrams]


def train_model(spark, text, max_grams):
    ngram_counts = Counter(extract_ngrams(pa.array([text]))[0].view(np.int64).tolist())
    rows = [("xx", *entry) for entry in ngram_counts.items()]
    counts_df = spark.createDataFrame(rows, "lang string, gram long, count long")
    return build_models(counts_df, max_grams)["xx"]


def ngram_probability(counts, ngram):
    if not ngram:
        return 2**-16
    backoff_prob = ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    next_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not next_counts:
        return backoff_prob
    return (
        max(counts[ngram] - DISCOUNT, 0) + DISCOUNT * len(next_counts) * backoff_prob
    ) / sum(next_counts)


def test_ngrams_contain_only_letters_and_boundaries_from_one_text():
    ngrams, offsets = extract_ngrams(pa.array(["1 Ab,  É", "", "42", "c"]))
    assert offsets.tolist() == [0, 5, 5, 5, 7]
    assert decode_ngrams(ngrams) == [
        "\0\0 a",
        "\0 ab",
        " ab ",
        "ab é",
        "b é ",
        "\0\0 c",
        "\0 c ",
    ]


def test_probabilities_match_kneser_ney_recursion(spark):
    train_text = texts.prose(1, 200, "abcd")
    counts = Counter(decode_ngrams(extract_ngrams(pa.array([train_text]))[0]))
    held_out = extract_ngrams(pa.array([texts.prose(2, 20, "abcde")]))[0]
    expected = [
        -math.log2(ngram_probability(counts, ngram))
        for ngram in decode_ngrams(held_out)
    ]
    assert train_model(spark, train_text, 10**6).bits(held_out) == pytest.approx(
        expected
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    model = train_model(spark, texts.prose(1, 2000, "aaaabbcd"), 40)
    assert 0 < sum(len(table._hashes) for table in model.shares[1:]) <= 40
    context = int.from_bytes("aaa\0".encode("utf-16-be"), "big")
    continuations = context + np.arange(2**16, dtype=np.uint64)
    assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [None, 200])
def test_pruning_preserves_ngrams_of_low_resource_language(spark, max_grams):
    corpus = {"large": texts.prose(1, 5000), "small": texts.prose(2, 10, "bcd")}
    ngrams = {
        lang: extract_ngrams(pa.array([text]))[0] for lang, text in corpus.items()
    }
    rows = [
        (lang, ngram, 1)
        for lang in ngrams
        for ngram in ngrams[lang].view(np.int64).tolist()
    ]
    counts_df = spark.createDataFrame(rows, "lang string, gram long, count long")
    small_ngrams = decode_ngrams(ngrams["small"])
    expected = [
        -math.log2(ngram_probability(Counter(small_ngrams), ngram))
        for ngram in small_ngrams
    ]
    assert build_models(counts_df, max_grams)["small"].bits(
        ngrams["small"]
    ) == pytest.approx(expected)


def test_accepts_known_languages_and_rejects_unknown_ones(spark):
    alphabets = {"aa": "aeiklmn", "bb": "aoustrn", "cc": "한국어말글"}
    rows = [
        (texts.prose(n, 40, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(60)
    ]
    corpus, langs = map(list, zip(*rows, ("zzz", None), (None, "aa"), strict=True))
    identifier = fit_languages(texts.documents(spark, corpus, lang=langs))
    held_out = [
        texts.prose(99, 10, alphabet) for alphabet in (*alphabets.values(), "жзиклмн")
    ]
    result_df = identify_languages(
        texts.documents(spark, [*held_out, None, "", "12 ?"]), identifier
    )
    predictions = texts.collect_sorted_by_id(
        result_df, "lang_pred", "lang_rejected", "lang_score"
    )
    assert [row[:2] for row in predictions[:3]] == [(lang, False) for lang in alphabets]
    assert predictions[3][0] in alphabets and predictions[3][1]
    assert predictions[4:] == [("und", True, 0)] * 3


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['medium']}/documents.parquet")
    result_df = queries.document_languages(spark, data_dirs["medium"]).where("held_out")
    held_out = result_df.join(docs, "doc_id").toPandas()
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert accuracy >= 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.03
    )
