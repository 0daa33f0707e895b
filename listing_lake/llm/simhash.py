"""Near-duplicate detection with SimHash, using segment popcounts to find candidate pairs.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. The range join buckets points into
several grids, each over a subset of the coordinates, so that points within range share a cell in at
least one grid. Pairs in a cell are filtered by Manhattan distance and verified by Hamming distance.

To avoid materializing all pairs in a group, identical fingerprints are deduplicated, skewed cells
are split into tiles across tasks, and each task emits only a forest with the same connected
components as its edges.
"""

import math
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listing_lake.functions.columns import row_hash
from listing_lake.llm.batches import map_group_shards, apply_text_udf
from listing_lake.llm.expressions import DOCUMENT_KEY, index_range, with_document_key
from listing_lake.operators.graphs import connected_components
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Short segments keep most of a fingerprint's entropy, which keeps cells small in a large corpus.
SEGMENT_BITS = 2
# Target limit on the average unrelated points per cell, and the size above which a cell is split.
CELL_POINTS = 64
TILE_POINTS = 512

_SEED = 42
_BANDS_PER_GRID = range(3, 8)
_SHARD_POINTS = 8192


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``, a bitwise majority vote over its shingle hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Text shorter than a shingle is
    treated as one shingle. The fingerprint is zero if the text is null or has no words.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_text_udf(hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts without words and rows with null ids are matched
    as usual; ``component_id`` is null if the component has only null ids. Duplicate rows are kept.
    """
    fingerprints = checkpoint(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    )
    grouped = checkpoint(with_duplicate_group(distinct_fingerprints, max_distance))
    duplicate_groups = (
        grouped.groupBy("group")
        .agg(F.min("least_id").alias("component_id"), F.sum("copies").alias("members"))
        .filter(F.col("members") > 1)
    )
    component_ids = (
        Lookup(duplicate_groups, ["group"])
        .join_to(grouped)
        .select("fingerprint", "component_id")
    )
    return (
        Lookup(component_ids, ["fingerprint"])
        .join_to(fingerprints, "left")
        .select(
            "doc_id",
            "fingerprint",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: its first document, with all columns.

    Null and empty texts are near duplicates of each other, and rows with a null id rank last. Ties
    on id and text are broken by a hash of the other columns, so the result is deterministic.
    """
    docs = with_document_key(docs)
    fingerprints = docs.select(
        *DOCUMENT_KEY, fingerprint(shingle_words).alias("fingerprint")
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    groups = with_duplicate_group(distinct_fingerprints, max_distance).groupBy("group")
    first_keys = groups.agg(F.min("first").alias("first")).select("first.*")
    candidates = docs.join(first_keys, DOCUMENT_KEY, "left_semi").groupBy(*DOCUMENT_KEY)
    deduplicated = candidates.agg(
        F.min_by(F.struct("*"), row_hash(docs.drop("text"))).alias("row")
    )
    return deduplicated.select("row.*").drop(*DOCUMENT_KEY)


def with_duplicate_group(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Add ``group``, the component's minimum fingerprint, to rows with distinct ``fingerprint``."""
    fingerprints = checkpoint(fingerprints)
    points = fingerprints.select(
        "fingerprint",
        embed_fingerprint(F.col("fingerprint"), segment_bits).alias("point"),
    )
    edges = map_group_shards(
        _split_cells_into_tiles(
            _assign_cells(
                points,
                _build_grid_masks(fingerprints.count(), max_distance, segment_bits),
            )
        ),
        "tile",
        lambda shard: _link_neighbors(shard, max_distance),
        "low long, high long",
        _SHARD_POINTS,
    )
    components = connected_components(
        edges.distinct().withColumn("graph", F.lit(0)), ["graph"]
    )
    group_ids = components.select("node", "component").toDF("fingerprint", "group")
    return fingerprints.join(group_ids, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    one = F.lit(1).cast("long")

    def encode_segment(start: int) -> Column:
        segment = F.shiftrightunsigned(fingerprint, start).bitwiseAND(
            2**segment_bits - 1
        )
        return F.shiftleft(
            F.call_function("shiftleft", one, F.bit_count(segment)) - 1, start
        )

    coordinates = map(encode_segment, range(0, 64, segment_bits))
    return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)


def _build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid, selecting the coordinates that the grid uses.

    Coordinates are assigned to bands round-robin. Points within range differ in at most
    ``max_distance`` bands, so there is one grid for each way of omitting that many bands. Larger
    corpora use more bands, which gives more grids with smaller cells and the same matches.
    """
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for bands_per_grid in _BANDS_PER_GRID:
        n_coordinates = (
            64 / segment_bits * bands_per_grid / (bands_per_grid + max_distance)
        )
        if n_points * collision_prob**n_coordinates <= CELL_POINTS:
            break
    bands = [0] * (bands_per_grid + max_distance)
    for bit in range(64):
        bands[bit // segment_bits % len(bands)] |= 1 << bit
    masks = [sum(grid_bands) for grid_bands in combinations(bands, bands_per_grid)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(points: DataFrame, grid_masks: list[int]) -> DataFrame:
    exploded = points.withColumn("grid", F.explode(F.lit(grid_masks)))
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    return exploded.select(cell.alias("cell"), "fingerprint", "point")


def _split_cells_into_tiles(cells: DataFrame) -> DataFrame:
    """Salt skewed cells into buckets of about ``TILE_POINTS``, with one tile per bucket pair."""
    bucket_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_POINTS).alias("parts")
    )
    cells = Lookup(bucket_counts.filter(F.col("parts") > 1), ["cell"]).join_to(
        cells, "left"
    )
    n_buckets = F.coalesce("parts", F.lit(1))
    bucket = F.pmod(F.xxhash64("fingerprint"), n_buckets)
    other_bucket = F.col("other")
    tile = F.xxhash64(
        "cell", F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
    )
    return cells.withColumn("other", F.explode(index_range(n_buckets))).select(
        tile.alias("tile"), "fingerprint", "point"
    )


def _link_neighbors(shard: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each tile and return edges from each component root to its nodes."""
    tiles, points, fingerprints = (
        shard[name].to_numpy() for name in ("tile", "point", "fingerprint")
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    points = points.view(np.uint64)
    fingerprints = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    roots = np.arange(len(nodes))
    rows = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_sets(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"low": nodes[roots][is_leaf], "high": nodes[is_leaf]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every node points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
