"""Sentence-level deduplication by hashing spans of consecutive sentences.

Spans are grouped by hash across the corpus, keeping only the first occurrence of each. Partial
aggregation limits skew: even a passage shared by a third of the corpus shuffles one row per task.
The first occurrences are joined back to their documents, and all other spans are duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from listing_lake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from listing_lake.llm.batches import apply_text_udf, to_struct_array
from listing_lake.llm.expressions import DOCUMENT_KEY, with_document_key, expand_struct

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
_SENTENCE_END_PATTERN = r"""(?:[.!?]["'”’»)]*\s|[。！？\n])\s*"""
_NON_UTF8_SENTINEL = b"\xff"
_SPANS_SCHEMA = "array<struct<high: long, low: long, number: int>>"
_RESULT_SCHEMA = (
    "kept_text string, n_sentences long, n_removed long, removed_chars long"
)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for treating consecutive sentences as a span.

    A span needs at least ``sentences`` sentences and ``min_chars`` characters, because a few very
    short sentences can repeat by chance. Fewer sentences also qualify if they reach ``long_chars``.
    Sentences are compared exactly, ignoring leading and trailing whitespace.
    """

    sentences: int = 3
    min_chars: int = 100
    long_chars: int = 160


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a span that also occurs earlier in the corpus.

    Adds or overwrites ``kept_text``, ``n_sentences``, ``n_removed`` and ``removed_chars``.
    Duplicates are detected on the input, before any removal. Null or empty text has no sentences
    and an empty ``kept_text``. Rows with a null id rank last. Rows with the same id and text are
    treated as one document, not as duplicates of each other.
    """
    docs = with_document_key(docs).drop("_firsts")
    spans = apply_text_udf(lambda texts: _Spans(texts, rule).hashed(), _SPANS_SCHEMA)
    first_occurrences = (
        docs.select(*DOCUMENT_KEY, spans.alias("spans"))
        .select(*DOCUMENT_KEY, F.inline("spans"))
        .groupBy("high", "low")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "number")).alias("first"))
        .select("first.*")
        # A document's spans are spread across all tasks, so map-side aggregation would not help.
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("number").alias("_firsts"))
    )
    result = apply_text_udf(
        lambda texts, span_indices: _Spans(texts, rule).keeping(span_indices),
        _RESULT_SCHEMA,
        "_firsts",
    )
    joined = docs.join(first_occurrences, DOCUMENT_KEY, "left")
    return expand_struct(joined, result).drop(*DOCUMENT_KEY, "_firsts")


class _Spans:
    """The shortest spans that start or end at each sentence in a batch of texts.

    These cover every longer span, so only they need to be hashed.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        delimited = pc.replace_substring_regex(
            texts, _SENTENCE_END_PATTERN, rb"\0" + _NON_UTF8_SENTINEL
        )
        segments = pc.split_pattern(delimited.cast(pa.binary()), _NON_UTF8_SENTINEL)
        non_empty = pc.not_equal(segments.flatten(), b"")
        self.sentences = segments.flatten().filter(non_empty).cast(pa.string())
        self.trimmed = pc.ascii_trim_whitespace(self.sentences)
        rows = pc.list_parent_indices(segments).filter(non_empty).to_numpy()
        self.sentence_offsets = lengths_to_offsets(
            np.bincount(rows, minlength=len(texts))
        )

        count = len(rows)
        lengths = pc.utf8_length(self.trimmed).to_numpy()
        starts = np.concatenate(
            [np.arange(count), count - _find_shortest_span_ends(lengths[::-1], rule)]
        )
        ends = np.concatenate(
            [_find_shortest_span_ends(lengths, rule), count - np.arange(count)]
        )
        is_valid = (starts >= 0) & (ends <= count)
        is_valid[is_valid] = rows[starts[is_valid]] == rows[ends[is_valid] - 1]
        distinct = pc.unique(
            np.sort(starts[is_valid] * (count + 1) + ends[is_valid])
        ).to_numpy()
        self.starts, self.ends = np.divmod(distinct, count + 1)
        self.offsets = np.searchsorted(self.starts, self.sentence_offsets)

    def hashed(self) -> pa.Array:
        """Return the 128-bit hash and index of every span in each text."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(self.trimmed, "", "\n")
        )
        span_slices = map(
            slice, offsets[self.starts].tolist(), offsets[self.ends].tolist()
        )
        digests = b"".join(
            map(xxh3_128_digest, map(data.tobytes().__getitem__, span_slices))
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        span_indices = concat_ranges(0, np.diff(self.offsets)).astype(np.int32)
        spans = to_struct_array(high=high, low=low, number=span_indices)
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), spans)

    def keeping(self, span_indices: pa.Array) -> pa.Array:
        """Remove spans not in ``span_indices`` and return each remaining text with its counts."""
        is_duplicate = np.ones(len(self.starts), bool)
        rows = pc.list_parent_indices(span_indices).to_numpy()
        is_duplicate[self.offsets[rows] + span_indices.flatten().to_numpy()] = False
        is_removed = np.zeros(len(self.sentences), bool)
        is_removed[
            concat_ranges(
                self.starts[is_duplicate], (self.ends - self.starts)[is_duplicate]
            )
        ] = True

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(values)[self.sentence_offsets])

        data, offsets = flatten_bytes(self.sentences.filter(~is_removed))
        return to_struct_array(
            kept_text=to_binary_array(
                data, offsets[lengths_to_offsets(sum_per_text(~is_removed))]
            ).cast(pa.string()),
            n_sentences=np.diff(self.sentence_offsets),
            n_removed=sum_per_text(is_removed),
            removed_chars=sum_per_text(
                is_removed * pc.utf8_length(self.sentences).to_numpy()
            ),
        )


def _find_shortest_span_ends(lengths: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the end of the shortest span starting at each sentence, out of bounds if none fits."""
    char_offsets = lengths_to_offsets(lengths)
    min_chars_ends = np.searchsorted(char_offsets, char_offsets[:-1] + rule.min_chars)
    long_chars_ends = np.searchsorted(char_offsets, char_offsets[:-1] + rule.long_chars)
    return np.minimum(
        np.maximum(np.arange(len(lengths)) + rule.sentences, min_chars_ends),
        long_chars_ends,
    )
