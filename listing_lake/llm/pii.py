"""Detect and mask PII with weak supervision, using only built-in Spark functions.

Regexes extract candidate spans, which regex, gazetteer and context labelers vote on. Spark counts
vote patterns across the corpus, producing a table whose size is bounded by the labelers. From that
table, expectation-maximisation estimates each labeler's accuracy and each pattern's probability of
being PII, and one classifier per PII kind is trained on these soft labels. Detection and masking
require no shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.expressions import (
    slice_bytes,
    let,
    prefix_scan,
    sanitized_text,
    expand_struct,
)
from listing_lake.llm.label_model import fit_label_model
from listing_lake.llm.logistic import Logistic
from listing_lake.llm.pii_kinds import PII_KINDS, Kind, extract_words

THRESHOLD = 0.5

_CONTEXT_CHARS_BEFORE = 30
_CONTEXT_CHARS_AFTER = 15
_NUM_SHAPE_FEATURES = 2


@dataclass(frozen=True)
class PiiKindModel:
    """The estimated labeler accuracies and the candidate classifier for one PII kind."""

    kind: Kind
    reliabilities: dict[str, float]
    classifier: Logistic


def fit_pii_models(
    docs: DataFrame, kinds: Sequence[Kind] = PII_KINDS
) -> list[PiiKindModel]:
    """Fit one model per PII kind from vote counts, without labels or collecting raw rows."""

    def extract_features(kind_idx: int, text: Column) -> Column:
        kind = F.lit(kind_idx)
        return _map_candidates(
            kinds[kind_idx], text, lambda features, _: features.withField("kind", kind)
        )

    candidates = docs.select(
        F.inline(
            let(
                sanitized_text(),
                lambda text: _flat_map_kinds(kinds, text, extract_features),
            )
        )
    )
    pattern_counts = sorted(
        candidates.groupBy("kind", "certain", "votes", "shape").count().collect()
    )
    return [
        _fit_kind_model(kind, [row for row in pattern_counts if row.kind == kind_idx])
        for kind_idx, kind in enumerate(kinds)
    ]


def detect_pii(docs: DataFrame, models: Sequence[PiiKindModel]) -> DataFrame:
    """Add or overwrite the ``personal_data`` and ``masked_text`` columns.

    ``personal_data`` lists spans sorted by start, then kind. Each has a ``kind``, ``start`` and
    ``end`` offsets in code points, a ``certain`` flag and a ``probability``. Spans flagged
    ``certain`` are always included. The classifier adds candidates with more positive than negative
    votes, unless an earlier span covers them. In ``masked_text``, each span or run of overlapping
    spans is replaced with a placeholder for its kind, such as ``[EMAIL]``.

    Null and empty texts have no spans and are left unchanged. The result depends only on the full
    text, so duplicate rows get the same result and IDs may be null.
    """
    kinds = [model.kind for model in models]

    def detect_spans(kind_idx: int, text: Column) -> Column:
        def classify(features: Column, offsets: dict[str, Column]) -> Column:
            return _classify_candidate(models[kind_idx], kind_idx, features, offsets)

        return F.array_compact(_map_candidates(kinds[kind_idx], text, classify))

    def detect_and_mask(text: Column) -> Column:
        sorted_spans = F.sort_array(_flat_map_kinds(kinds, text, detect_spans))
        return let(
            let(sorted_spans, _with_previous_max_end),
            lambda spans: _build_masked_result(text, spans),
        )

    return expand_struct(docs, let(sanitized_text(), detect_and_mask))


def _flat_map_kinds(
    kinds: Sequence[Kind], text: Column, func: Callable[[int, Column], Column]
) -> Column:
    """Flat-map ``func`` over the kinds. Adjacent kinds that share a hint evaluate it only once."""
    group_results = (
        F.when(
            text.rlike(hint),
            F.concat(*(func(kind_idx, text) for kind_idx in kind_indices)),
        )
        for hint, kind_indices in groupby(
            range(len(kinds)), lambda kind_idx: kinds[kind_idx].hint
        )
    )
    return F.flatten(F.array_compact(F.array(*group_results)))


def _map_candidates(
    kind: Kind, text: Column, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Apply ``func`` to each candidate's features and offsets, and return an array of the results.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them. The gaps also provide the context, which avoids scanning the
    text once per candidate.
    """

    def compute_end_offsets(matches: Column, gaps: Column) -> Column:
        def segment_lengths(length_fn: Callable[[Column], Column]) -> Column:
            return F.transform(
                matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )

        char_and_byte_lengths = F.array(
            segment_lengths(F.length), segment_lengths(F.octet_length)
        )
        return F.transform(
            char_and_byte_lengths, lambda lengths: prefix_scan(operator.add, lengths)
        )

    def map_matches(matches: Column, gaps: Column, end_offsets: Column) -> Column:
        def map_match(value: Column, i: Column) -> Column:
            offsets = {
                "start": end_offsets[0][i] - F.length(value),
                "end": end_offsets[0][i],
                "first_byte": end_offsets[1][i] - F.octet_length(value),
                "end_byte": end_offsets[1][i],
            }
            return let(
                _extract_candidate_features(kind, value, gaps[i], gaps[i + 1]),
                lambda features: func(features, offsets),
            )

        return F.transform(matches, map_match)

    def map_if_nonempty(matches: Column) -> Column:
        results = let(
            F.split(text, kind.pattern),
            lambda gaps: let(
                compute_end_offsets(matches, gaps),
                lambda ends: map_matches(matches, gaps, ends),
            ),
        )
        return F.when(F.size(matches) > 0, results).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), map_if_nonempty)


def _extract_candidate_features(
    kind: Kind, value: Column, before: Column, after: Column
) -> Column:
    """Return a candidate's ``certain`` flag, labeler votes, and binned length and digit ratio."""

    def apply_labelers(candidate: Column) -> Column:
        return F.array(*(labeler(candidate) for labeler in kind.labelers.values()))

    context_parts = F.right(before, F.lit(_CONTEXT_CHARS_BEFORE)), F.left(
        after, F.lit(_CONTEXT_CHARS_AFTER)
    )
    context = extract_words(F.concat_ws(" ", *context_parts)).alias("context")
    digit_ratio = F.regexp_count(value, F.lit("[0-9]")) / F.length(value)
    shape = (F.least(F.length(value) / 40, F.lit(1)), digit_ratio)
    return F.struct(
        (kind.certain(value) if kind.certain else F.lit(False)).alias("certain"),
        let(F.struct(value.alias("value"), context), apply_labelers).alias("votes"),
        F.array(*(F.floor(4 * feature) / 4 for feature in shape)).alias("shape"),
    )


def _fit_kind_model(kind: Kind, pattern_counts: list) -> PiiKindModel:
    num_labelers = len(kind.labelers)
    features = np.array([row.votes + row.shape for row in pattern_counts], float)
    features = features.reshape(-1, num_labelers + _NUM_SHAPE_FEATURES)
    counts = np.array([row["count"] for row in pattern_counts], float)
    is_certain = np.array([row.certain for row in pattern_counts], bool)
    accuracy, soft_labels = fit_label_model(
        features[:, :num_labelers], counts, is_certain
    )
    prior_model = Logistic(-1.0, (1.5,) * num_labelers + (0.0,) * _NUM_SHAPE_FEATURES)
    classifier = prior_model.fitted_to_counts(features, counts * soft_labels, counts)
    return PiiKindModel(
        kind, dict(zip(kind.labelers, accuracy.tolist(), strict=True)), classifier
    )


def _classify_candidate(
    model: PiiKindModel, kind_idx: int, features: Column, offsets: dict[str, Column]
) -> Column:
    """Return the candidate as a span struct that sorts by start and kind, or null if rejected."""
    votes = [features.votes[i] for i in range(len(model.kind.labelers))]
    shape = [features.shape[i] for i in range(_NUM_SHAPE_FEATURES)]
    probability = model.classifier.probability([*votes, *shape])
    fields = {
        "start": offsets["start"],
        "number": F.lit(kind_idx),
        "kind": F.lit(model.kind.name),
    }
    fields |= offsets | {"certain": features.certain, "probability": probability}
    is_accepted = features.certain | ((sum(votes) > 0) & (probability >= THRESHOLD))
    return F.when(
        is_accepted, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def _with_previous_max_end(spans: Column) -> Column:
    """Add ``reached``, the maximum end byte offset of all preceding spans, to each sorted span."""
    return F.zip_with(
        spans,
        F.slice(
            F.array_prepend(prefix_scan(F.greatest, spans.end_byte), 0),
            1,
            F.size(spans),
        ),
        lambda span, previous_max_end: span.withField("reached", previous_max_end),
    )


def _build_masked_result(text: Column, spans: Column) -> Column:
    def mask_text(text_bytes: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap = slice_bytes(text_bytes, span.reached, span.first_byte).cast("string")
            segment = F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(span.first_byte >= span.reached, segment)

        suffix = slice_bytes(
            text_bytes, F.array_max(spans.end_byte), F.length(text_bytes)
        ).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    output_fields = ("kind", "start", "end", "certain", "probability")
    output_spans = F.transform(
        F.filter(spans, lambda span: span.certain | (span.end_byte > span.reached)),
        lambda span: F.struct(*(span[name].alias(name) for name in output_fields)),
    )
    masked_text = F.when(F.size(spans) > 0, let(text.cast("binary"), mask_text))
    return F.struct(
        output_spans.alias("personal_data"),
        F.coalesce(masked_text, "text").alias("masked_text"),
    )
