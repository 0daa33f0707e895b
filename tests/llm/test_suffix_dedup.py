"""Test suffix arrays against a naive sort, and deduplication against a sliding-window scan."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listing_lake.llm import queries, suffix_dedup
from listing_lake.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm import brute_force, texts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    pairs = zip([b"", *prefixes], prefixes, strict=False)
    expected = [len(os.path.commonprefix(pair)) for pair in pairs]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), suffix_array, depth).tolist()
        == expected
    )


def assert_equals_brute_force(spark, corpus, min_length):
    result_df = suffix_dedup.remove_repeated_bytes(
        texts.documents(spark, corpus), min_length
    )
    expected = brute_force.remove_repeated_bytes(corpus, min_length)
    assert texts.collect_sorted_by_id(result_df, "removed", "kept") == expected


def test_duplicates_require_100_bytes_and_cannot_cross_document_boundaries(spark):
    base = texts.prose(1)
    corpus = [base, base[:99], base[5:105], base[200:260], base[260:320], "é" * 51]
    assert_equals_brute_force(
        spark, [*corpus, *texts.EDGE_CASE_TEXTS, texts.prose(2, 15_000) * 2], 100
    )


@pytest.mark.parametrize(
    ("length", "passages_per_shard"), [(12, 3), (30, 5), (30, 1000)]
)
def test_skewed_anchors_do_not_affect_results(
    spark, monkeypatch, length, passages_per_shard
):
    monkeypatch.setattr(suffix_dedup, "PASSAGES_PER_SHARD", passages_per_shard)
    rng = random.Random(length)
    fragments = ["a", "b", "é", "\x00", "a common line of text ", "abab" * 5, "xyz"]
    corpus = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(80)]
    assert_equals_brute_force(spark, corpus, length)


def test_query_matches_brute_force(spark, data_dirs):
    corpus = texts.read_table_columns(data_dirs["small"], "documents")["text"]
    reference = brute_force.remove_repeated_bytes(corpus, 100)
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            brute_force.sha256(kept),
        )
        for text, (spans, kept) in zip(corpus, reference, strict=True)
    ]
    result_df = queries.repeated_bytes(spark, data_dirs["small"])
    assert (
        texts.collect_sorted_by_id(
            result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
