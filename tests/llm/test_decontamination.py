"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from listing_lake.llm import decontamination, queries
from listing_lake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
)
from listing_lake.operators import skew
from tests.llm import brute_force, texts


def make_items_df(spark, *items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_13_token_window_tolerates_two_substitutions_but_not_three(spark):
    words = texts.prose(1, 13).split()
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    corpus = [
        " ".join("x" if i in edit else w for i, w in enumerate(words)) for edit in edits
    ]
    result_df = find_overlaps(
        texts.documents(spark, corpus), make_items_df(spark, " ".join(words))
    )
    assert texts.collect_sorted_by_id(result_df, "contaminated") == [
        len(edit) == 2 for edit in edits
    ]


def test_overlap_reports_item_and_position_ignoring_case_and_punctuation(spark):
    item = texts.prose(1, 30)
    short_item = texts.prose(2, 7)
    excerpt = item.upper().split()[5:25]
    excerpt[10] = "changed"
    corpus = [
        "One, two: " + ",\n".join(excerpt),
        f"{short_item} and {short_item}",
        short_item.rpartition(" ")[0],
    ]
    items_df = make_items_df(spark, item, short_item, corpus[2], None, "")
    result_df = find_overlaps(texts.documents(spark, corpus), items_df.union(items_df))
    expected = [[(0, 1, 22, 19)], [(1, 0, 7, 7), (1, 8, 15, 7)], []]
    assert texts.collect_sorted_by_id(result_df, "overlaps") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_filtering_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(6)
    corpus = [" ".join(rng.choices("abc", k=rng.randrange(50))) for _ in range(150)]
    corpus += texts.EDGE_CASE_TEXTS
    items = [
        " ".join(rng.choices("abc", k=size)) for size in (6, 7, 12, 13, 14, 30, 45)
    ]
    clean_df = drop_contaminated(
        texts.documents(spark, corpus), make_items_df(spark, *items)
    )
    expected = [
        text
        for text in corpus
        if not any(brute_force.overlaps(text, item) for item in items)
    ]
    assert (
        len(corpus) - 10 > len(expected)
        and texts.collect_sorted_by_id(clean_df, "text") == expected
    )


@pytest.mark.parametrize(
    ("places", "broadcast_bytes"), [(0, 2**20), (2, 0), (1000, 2**20)]
)
def test_overlaps_match_brute_force_regardless_of_seed_skew_threshold(
    spark, monkeypatch, places, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "PLACES_PER_SEED", places)
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(7)
    corpus = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)]
    items = [
        " ".join(rng.choices("ab", k=size)) for size in (30, 6, 9, 12, 13, 7, 14, 45)
    ]
    items += [items[0].upper(), items[4], "a " * 20]
    corpus += [*items, "a " * 50, None, ""]
    result_df = find_overlaps(
        texts.documents(spark, corpus), make_items_df(spark, *items)
    )
    expected = [brute_force.find_all_overlaps(text, items) for text in corpus]
    assert texts.collect_sorted_by_id(result_df, "overlaps") == expected
    clean_df = drop_contaminated(
        texts.documents(spark, corpus), make_items_df(spark, *items)
    )
    assert texts.collect_sorted_by_id(clean_df, "doc_id") == [
        i for i, overlaps in enumerate(expected) if not overlaps
    ]


def test_shared_passage_matches_every_item_including_duplicates(spark):
    passage = texts.prose(1, 20)
    long_item = f"{passage} {texts.prose(2, 15)}"
    result_df = find_overlaps(
        texts.documents(spark, [long_item]),
        make_items_df(spark, passage, long_item, long_item),
    )
    assert texts.collect_sorted_by_id(result_df, "overlaps") == [
        [(0, 0, 20, 20), (1, 0, 35, 35), (2, 0, 35, 35)]
    ]


def test_full_template_matches_all_items_and_short_prefix_matches_none(spark):
    template = texts.prose(0, 20)
    items = [f"{template} {texts.prose(n, 15)}" for n in range(1, 2001)]
    prefix = " ".join(template.split()[:10])
    corpus = [
        f"{texts.prose(n, 5)} {(prefix, template)[n % 2]}" for n in range(3000, 5000)
    ]
    result_df = find_overlaps(
        texts.documents(spark, [*corpus, items[7]]), make_items_df(spark, *items)
    )
    grouped_df = result_df.groupBy("overlaps").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_id")
    )
    item_overlaps = [
        (n, *brute_force.find_all_overlaps(items[7], [item])[0][1:])
        for n, item in enumerate(items)
    ]
    assert item_overlaps[0] == (0, 0, 22, 20) and item_overlaps[7] == (7, 0, 35, 35)
    assert texts.collect_sorted_by_id(grouped_df, "doc_id", "overlaps") == [
        (list(range(0, 2000, 2)), []),
        (list(range(1, 2000, 2)), [(n, 5, 25, 20) for n in range(2000)]),
        ([2000], item_overlaps),
    ]


def test_rule_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask tolerates"):
        OverlapRule(masks=("1111111",))


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dirs):
    def normalize(text):
        return " ".join(text.lower().replace(".", " ").replace(",", " ").split())

    items = list(
        map(
            normalize,
            texts.read_table_columns(data_dirs["medium"], "benchmark")["text"],
        )
    )
    corpus = map(
        normalize, texts.read_table_columns(data_dirs["medium"], "documents")["text"]
    )
    expected = [any(item in text for item in items) for text in corpus]
    result_df = queries.benchmark_contamination(spark, data_dirs["medium"])
    assert (
        any(expected)
        and texts.collect_sorted_by_id(result_df, "contaminated") == expected
    )
