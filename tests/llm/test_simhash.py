"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from listing_lake.llm import queries, simhash
from listing_lake.operators import graphs
from tests.llm import brute_force, texts


def signed(number):
    return number - (number >> 63 << 64)


def flip_random_bits(rng, number, n_bits):
    return number ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_distance_equals_l1_distance_of_segment_bit_counts(
    spark, segment_bits
):
    def count_bits(number):
        starts = range(0, 64, segment_bits)
        return [
            f"{number:064b}".count("1", start, start + segment_bits) for start in starts
        ]

    rng = random.Random(4)
    pairs = [
        (0, 2**64 - 1),
        *((rng.getrandbits(64), rng.getrandbits(64)) for _ in range(50)),
    ]
    df = spark.createDataFrame(
        [tuple(map(signed, pair)) for pair in pairs], "a long, b long"
    )
    left, right = (
        simhash.embed_fingerprint(F.col(name), segment_bits) for name in "ab"
    )
    expected = [
        sum(abs(x - y) for x, y in zip(*map(count_bits, pair), strict=True))
        for pair in pairs
    ]
    distances_df = df.select(F.bit_count(left.bitwiseXOR(right)))
    assert [distance for (distance,) in distances_df.collect()] == expected


@pytest.mark.parametrize(
    ("segment_bits", "cell_points", "tile_points", "edges_per_task"),
    [(2, 64, 512, 10**5), (2, 64, 8, 0), (2, 0, 512, 10**5), (8, 64, 30, 10**5)],
)
def test_groups_are_connected_components_within_hamming_distance_three(
    spark, monkeypatch, segment_bits, cell_points, tile_points, edges_per_task
):
    monkeypatch.setattr(simhash, "CELL_POINTS", cell_points)
    monkeypatch.setattr(simhash, "TILE_POINTS", tile_points)
    monkeypatch.setattr(graphs, "MAX_EDGES_PER_TASK", edges_per_task)
    rng, fingerprints = random.Random(5), [0]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.choice([1, 3, 3, 3, 4]))
        )
    dense_cluster = [
        flip_random_bits(rng, 2**63, rng.randint(1, 5)) for _ in range(200)
    ]
    fingerprints = sorted({*fingerprints, *dense_cluster}, key=signed)
    df = spark.createDataFrame(
        [(signed(number),) for number in fingerprints], "fingerprint long"
    )
    rows = sorted(simhash.with_duplicate_group(df, 3, segment_bits).collect())
    expected = [
        signed(fingerprints[root])
        for root in brute_force.label_connected_components(fingerprints)
    ]
    assert [row.group for row in rows] == expected


def test_edge_case_fingerprints_match_and_dedup_keeps_one_row_per_group(spark):
    long_text = texts.prose(1, 5000)
    corpus = [
        *texts.EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " more",
        "two words",
        "É",
        "é",
    ]
    fingerprints = list(map(brute_force.simhash, corpus))
    components = brute_force.label_connected_components(fingerprints)
    docs = texts.documents(spark, corpus)
    actual = texts.collect_sorted_by_id(
        simhash.near_duplicate_groups(docs), "fingerprint", "component_id"
    )
    assert actual == list(zip(map(signed, fingerprints), components, strict=True))
    deduplicated_df = simhash.drop_near_duplicates(docs.union(docs))
    assert texts.collect_sorted_by_id(deduplicated_df, "doc_id") == sorted(
        set(components)
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [
        (1, texts.prose(1), source, {"crawl": source})
        for source in ("a", "b", "c", None)
    ]
    schema = "doc_id long, text string, `web.site` string, row map<string, string>"
    input_dfs = (
        spark.createDataFrame(data, schema).coalesce(1) for data in (rows, rows[::-1])
    )
    forward, reverse = (
        simhash.drop_near_duplicates(docs).collect() for docs in input_dfs
    )
    assert forward == reverse and len(forward) == 1 and tuple(forward[0]) in rows


def test_query_matches_brute_force(spark, data_dirs):
    docs = texts.read_table_columns(data_dirs["medium"], "documents")
    fingerprints = list(map(brute_force.simhash, docs["text"]))
    components = [
        docs["doc_id"][root]
        for root in brute_force.label_connected_components(fingerprints)
    ]
    result_df = queries.simhash_groups(spark, data_dirs["medium"])
    expected = list(zip(map("{:016x}".format, fingerprints), components, strict=True))
    assert (
        texts.collect_sorted_by_id(result_df, "fingerprint", "component_id") == expected
    )
