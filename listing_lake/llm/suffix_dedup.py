"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is ``min_bytes`` consecutive bytes of one document, and every occurrence after the first is
a duplicate. A suffix array can only find identical windows within a shard, so the corpus is
partitioned by content:

1. A window's anchor (minimizer) is the minimum hash of its shorter, fixed-length substrings.
   Identical windows share an anchor. Adjacent windows usually do too, and are shuffled together
   as one passage.
2. Anchors are counted first, without their data. If an anchor is unique, all its windows are first
   occurrences and need no sorting. This covers most of the corpus.
3. The remaining passages are grouped by anchor, with exact duplicates reduced to their first
   occurrence before the shuffle. Passages with a skewed anchor are split again using longer
   anchors, up to the full window, so shard size does not grow with the corpus.
4. In each shard's suffix array, adjacent entries with a common prefix of ``min_bytes`` are
   identical windows, and the earliest in each run is the first occurrence.

Hashes are only used for partitioning, so collisions add work but do not affect the result.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_min,
)
from listing_lake.llm.batches import map_slices, map_group_shards
from listing_lake.llm.expressions import (
    DOCUMENT_KEY,
    slice_bytes,
    with_document_key,
    let,
    sanitized_text,
    expand_struct,
)
from listing_lake.llm.suffix_array import build_lcp_array, build_suffix_array
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint, staged, temporary_folder

MIN_BYTES = 100
PASSAGES_PER_SHARD = 1000

_WINDOWS_PER_PASSAGE = 256
_WINDOWS_PER_STEP = 2**16
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# The windows of one document from ``start`` (inclusive) to ``end`` (exclusive).
_RANGE = [*DOCUMENT_KEY, "start", "end"]
_RANGE_SCHEMA = "_place long, _variant long, start int, end int"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs earlier in the corpus.

    Adds or overwrites ``n_bytes``, ``removed`` (maximal ranges as ``start`` and ``end`` byte
    offsets) and ``kept`` (the remaining bytes). ``kept`` is binary because a removal can split a
    character. Windows may overlap, never cross documents, and are compared before any removal.

    Null text has zero bytes, and text shorter than a window is unchanged. Rows with a null id rank
    last. Rows with the same id and text are treated as one document, not as duplicates.
    """
    docs = with_document_key(docs).drop("_firsts")
    texts = docs.select(*DOCUMENT_KEY, _text_bytes().alias("data"))
    with temporary_folder(docs.sparkSession, "passages") as folder:
        unique = staged(
            _merge_ranges_per_document(_find_unique_windows(texts, min_bytes)), folder
        )
        unresolved = _find_unresolved_windows(
            texts.join(unique, DOCUMENT_KEY, "left"), _firsts(), min_bytes
        )
        deduplicated_ranges = map_group_shards(
            _deduplicate_into_bounded_groups(unresolved, min_bytes, folder),
            "anchor",
            lambda shard: _find_first_occurrences(shard, min_bytes),
            _RANGE_SCHEMA,
            PASSAGES_PER_SHARD,
        )
        unique_ranges = unique.select(*DOCUMENT_KEY, F.inline("_firsts"))
        first_occurrences = checkpoint(
            _merge_ranges_per_document(deduplicated_ranges.unionByName(unique_ranges))
        )
    result = let(_text_bytes(), lambda data: _remove_repeats(data, min_bytes))
    joined = docs.join(first_occurrences, DOCUMENT_KEY, "left")
    return expand_struct(joined, result).drop(*DOCUMENT_KEY, "_firsts")


def _text_bytes() -> Column:
    return sanitized_text().cast("binary")


def _empty_ranges() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def _firsts() -> Column:
    return F.coalesce("_firsts", _empty_ranges())


def _make_range(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _drop_empty_ranges(spans: Column) -> Column:
    return F.filter(spans, lambda span: span.start < span.end)


def _find_gaps(spans: Column, total: Column) -> Column:
    """Return the ranges in ``[0, total)`` not covered by the sorted, disjoint ``spans``."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, total)
    return _drop_empty_ranges(F.zip_with(starts, ends, _make_range))


def _merge_ranges_per_document(windows: DataFrame) -> DataFrame:
    """Collect disjoint ranges into a sorted ``_firsts`` per document, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    merged_bounds = (
        F.sort_array(F.array_except(*bounds))
        for bounds in ((starts, ends), (ends, starts))
    )
    # A document's ranges are spread across all tasks, so map-side aggregation would not help.
    by_document = windows.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    return by_document.agg(F.zip_with(*merged_bounds, _make_range).alias("_firsts"))


def _anchor_lengths(min_bytes: int) -> list[int]:
    return sorted({max(1, min_bytes // 3), max(1, min_bytes * 5 // 6), min_bytes})


def _find_unresolved_windows(
    texts: DataFrame, resolved: Column, min_bytes: int
) -> DataFrame:
    """Return the windows outside ``resolved`` as bounded-length ranges with their ``data``."""

    def split_into_chunks(gap: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            end = F.least(start + _WINDOWS_PER_STEP, gap.end)
            data = slice_bytes(F.col("data"), start, end + min_bytes - 1)
            return F.struct(start.alias("start"), end.alias("end"), data.alias("data"))

        return F.transform(
            F.sequence(gap.start, gap.end - 1, F.lit(_WINDOWS_PER_STEP)), build_chunk
        )

    gaps = _find_gaps(resolved, F.length("data") - min_bytes + 1)
    return texts.select(
        *DOCUMENT_KEY, F.inline(F.flatten(F.transform(gaps, split_into_chunks)))
    )


def _find_unique_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ranges whose anchor occurs only once in the corpus."""
    windows = _find_unresolved_windows(texts, _empty_ranges(), min_bytes)
    return (
        _split_into_passages(
            windows, min_bytes, _anchor_lengths(min_bytes)[0], with_data=False
        )
        .groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            *(F.min(name).alias(name) for name in _RANGE),
        )
        .filter(F.col("total") == 1)
        .select(*_RANGE)
    )


def _deduplicate_into_bounded_groups(
    windows: DataFrame, min_bytes: int, folder: str
) -> DataFrame:
    """Keep the first occurrence of each passage, splitting skewed anchors to bound group size."""
    groups = []
    for anchor_bytes in _anchor_lengths(min_bytes):
        by_content = _split_into_passages(windows, min_bytes, anchor_bytes).groupBy(
            "anchor", "data"
        )
        first_occurrences = by_content.agg(F.min(F.struct(*_RANGE)).alias("first"))
        passages = staged(first_occurrences.select("anchor", "data", "first.*"), folder)
        anchor_counts = passages.groupBy("anchor").count()
        skewed_anchors = Lookup(
            anchor_counts.filter(F.col("count") > PASSAGES_PER_SHARD), ["anchor"]
        )
        if not skewed_anchors.count or anchor_bytes == min_bytes:
            break
        groups.append(skewed_anchors.join_to(passages, "left_anti"))
        windows = skewed_anchors.join_to(passages, "left_semi").repartition(*_RANGE)
    return reduce(DataFrame.unionByName, groups, passages)


def _split_into_passages(
    windows: DataFrame, min_bytes: int, anchor_bytes: int, with_data: bool = True
) -> DataFrame:
    """Split ranges where the anchor changes. ``occurrences`` > 1 if it recurs in a passage."""
    max_anchor_offset = min_bytes - anchor_bytes

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text, offsets = flatten_bytes(batch["data"])
        hashes = _rolling_hashes(text, anchor_bytes)
        anchors = sliding_min(hashes, max_anchor_offset + 1)
        rows, starts, lengths = _find_runs(anchors, offsets, min_bytes)
        repeat_positions = 1 + np.flatnonzero(
            hashes[max_anchor_offset + 1 :] == anchors[:-1]
        )
        repeat_counts = np.diff(
            np.searchsorted(repeat_positions, [starts + 1, starts + lengths]), axis=0
        )[0]
        columns = _build_range_columns(batch, rows, starts - offsets[rows], lengths)
        columns |= {
            "anchor": anchors[starts].view(np.int64),
            "occurrences": 1 + repeat_counts,
        }
        if with_data:
            byte_lengths = lengths + min_bytes - 1
            columns["data"] = to_binary_array(
                text[concat_ranges(starts, byte_lengths)],
                lengths_to_offsets(byte_lengths),
            )
        yield pa.record_batch(columns)

    schema = (
        f"{_RANGE_SCHEMA}, anchor long, occurrences long" + ", data binary" * with_data
    )
    return map_slices(
        windows.select(*_RANGE, "data"), "data", split_batch, schema, _WINDOWS_PER_STEP
    )


def _rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at every position using prefix doubling."""
    hashes, prefix_length = text.astype(np.uint64), 1
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        mixed = hashes[:-step] * _MIXER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed * _MIXER
        prefix_length = prefix_length + step
    return hashes


def _find_runs(
    values: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and length of each run of equal-valued windows, splitting long runs."""
    window_ends = offsets[1:] - min_bytes + 1
    boundaries = np.append(run_start_mask(values), True)
    boundaries[offsets[:-1]] = boundaries[window_ends] = True
    boundaries = np.flatnonzero(boundaries)
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    chunk_counts = np.where(
        starts < window_ends[rows], -((starts - ends) // _WINDOWS_PER_PASSAGE), 0
    )
    run_indices = lengths_to_parent_indices(chunk_counts)
    starts = starts[run_indices] + concat_ranges(0, chunk_counts) * _WINDOWS_PER_PASSAGE
    return (
        rows[run_indices],
        starts,
        np.minimum(ends[run_indices] - starts, _WINDOWS_PER_PASSAGE),
    )


def _build_range_columns(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the ``_RANGE`` columns for runs of windows starting ``offsets`` bytes into ``rows``."""
    starts = batch["start"].to_numpy()[rows] + offsets
    key_columns = {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY}
    return key_columns | {
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
    }


def _find_first_occurrences(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the ranges of a shard's windows that are first occurrences in the corpus."""
    shard = shard.sort_by([(name, "ascending") for name in _RANGE])
    text, offsets = flatten_bytes(shard["data"])
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = True

    suffixes = build_suffix_array(text, min_bytes)
    windows = suffixes[is_window[suffixes]]
    group_starts = np.flatnonzero(build_lcp_array(text, windows, min_bytes) < min_bytes)
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(windows, group_starts)] = True

    runs = _find_runs(is_first, offsets, min_bytes)
    rows, starts, lengths = (column[is_first[runs[1]]] for column in runs)
    return pa.record_batch(
        _build_range_columns(shard, rows, starts - offsets[rows], lengths)
    )


def _remove_repeats(data: Column, min_bytes: int) -> Column:
    size = F.length(data)

    def to_retained_range(span: Column) -> Column:
        """Map first-occurrence windows to the bytes not covered by a duplicate on either side."""
        start = F.when(span.start > 0, span.start + min_bytes - 1).otherwise(0)
        return _make_range(
            start, F.when(span.end + min_bytes > size, size).otherwise(span.end)
        )

    def build_result(retained_ranges: Column) -> Column:
        segments = F.transform(
            retained_ranges,
            lambda span: slice_bytes(data, span.start, span.end).cast("string"),
        )
        return F.struct(
            size.cast("long").alias("n_bytes"),
            _find_gaps(retained_ranges, size).alias("removed"),
            F.array_join(segments, "").cast("binary").alias("kept"),
        )

    short_text_ranges = F.when(size < min_bytes, F.array(_make_range(F.lit(0), size)))
    return let(
        short_text_ranges.otherwise(
            _drop_empty_ranges(F.transform(_firsts(), to_retained_range))
        ),
        build_result,
    )
