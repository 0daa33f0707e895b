"""Group near-duplicate texts with MinHash LSH so that a model can count each group once.

Two texts are linked if any band of their MinHash signatures matches. Unlike SimHash with a small
Hamming distance threshold, this still works when each duplicate contains some unique words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listing_lake.llm.arrays import run_start_mask, dictionary_encode, split_words
from listing_lake.llm.batches import apply_text_udf
from listing_lake.operators.graphs import connected_components
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint

_SHINGLE_SIZE = 3
# A pair is linked with probability 99.9% at a shingle Jaccard similarity of 0.8, and 0.2% at 0.2.
_LSH_BANDS = 24
_HASHES_PER_BAND = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_duplicate_group(df: DataFrame) -> DataFrame:
    """Add a ``group`` ID shared by exact and near duplicates of ``text``; null for unique texts."""
    text_hash = F.xxhash64("text").alias("node")
    signatures = checkpoint(
        df.select(
            text_hash,
            apply_text_udf(_compute_minhash_bands, "array<long>").alias("bands"),
        )
    )
    bands = signatures.select(
        F.col("node").alias("high"), F.explode("bands").alias("band")
    )
    buckets = bands.groupBy("band").agg(
        F.min("high").alias("low"), F.count("*").alias("texts")
    )
    buckets = Lookup(buckets.filter(F.col("texts") > 1).drop("texts"), ["band"])
    pairs = checkpoint(buckets.join_to(bands).select("low", "high").distinct())

    # Exact duplicates share a node, whose only edge may be a self-loop.
    edges = pairs.filter(F.col("low") < F.col("high")).withColumn("graph", F.lit(0))
    groups = (
        pairs.select(F.col("high").alias("node"))
        .distinct()
        .join(connected_components(edges, ["graph"]), "node", "left")
        .select("node", F.coalesce("component", "node").alias("group"))
    )
    return (
        Lookup(groups, ["node"]).join_to(df.select("*", text_hash), "left").drop("node")
    )


def _compute_minhash_bands(texts: pa.Array) -> pa.Array:
    words, row_ids = split_words(pc.utf8_lower(texts))
    word_ids, vocab = dictionary_encode(words)
    vocab_bytes = vocab.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, vocab_bytes), np.uint64)[word_ids]
    shingles = hashes * _HASH_MULTIPLIER
    for shift in range(1, _SHINGLE_SIZE):
        shingles[:-shift] += hashes[shift:] * (row_ids[shift:] == row_ids[:-shift])
        shingles *= _HASH_MULTIPLIER
    shingles = (shingles >> 32).astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(row_ids))

    bands = np.tile(np.arange(_LSH_BANDS, dtype=np.uint64), (len(texts), 1))
    nonempty_rows = row_ids[starts]
    for seed in range(_LSH_BANDS * _HASHES_PER_BAND):
        odd_multiplier = np.uint32(xxh64_intdigest(b"", seed) >> 32 | 1)
        min_hashes = np.minimum.reduceat(shingles * odd_multiplier, starts)
        band = seed % _LSH_BANDS
        bands[nonempty_rows, band] = (
            bands[nonempty_rows, band] * _HASH_MULTIPLIER + min_hashes
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * _LSH_BANDS
    return pa.ListArray.from_arrays(offsets, bands.view(np.int64).reshape(-1))
