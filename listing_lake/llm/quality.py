"""Quality rules with adaptive thresholds for each language and source.

Metrics are computed once per document, and each signal gets a quantile sketch per language and
source. A document fails a rule if its signal lies far outside its group's quartiles (Tukey's
fences). Unlike a fixed percentile, this removes nothing from a clean source; unlike a fixed cutoff,
it adapts to languages with long words and sources with many tables.

Many signals are zero for most texts, so their interquartile range is zero. The spread is then
estimated from the tail quantiles, excluding extreme outliers, which would otherwise widen the
thresholds enough to pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm import quantile_sketch
from listing_lake.llm.arrays import dictionary_encode, split_words
from listing_lake.llm.batches import apply_text_udf, to_struct_array
from listing_lake.llm.expressions import expand_struct
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE_MULTIPLIER = 3.0
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)

# Document count at which a source's quartiles get the same weight as its language's, and a
# language's the same as the corpus's. This stops small groups from setting their own thresholds.
_PRIOR_DOCUMENTS = 30
_QUARTILES = {"lower": 0.25, "upper": 0.75}
_TAIL_QUANTILES = {"bottom": 0.01, "top": 0.99}
# The effect of one word in the shortest accepted text; a smaller spread would only flag noise.
_MIN_SPREAD = 1 / MIN_WORDS
_GROUP_KEYS = ["_lang", "_source"]


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics. ``coarse_spread`` sets the fences that identify extreme outliers."""

    numerator: str
    denominator: str
    coarse_spread: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.6, can_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.17),
    "repetition": Signal("n_repeat_words", "n_words", 0.14),
    "upper_case": Signal("n_upper_words", "n_words", 0.08),
    "letterless": Signal("n_letterless_words", "n_words", 0.08),
}


def apply_quality_rules(
    docs: DataFrame, fence_spreads: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the metrics and the rule results for every row.

    Thresholds are computed from all input rows, including duplicates. See ``measure`` and
    ``apply_thresholds``.
    """
    metrics = checkpoint(measure(docs).select("doc_id", "lang", "source", *METRICS))
    return apply_thresholds(
        metrics, compute_thresholds(sketch_signals(metrics), fence_spreads)
    )


def drop_low_quality(
    docs: DataFrame, fence_spreads: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their metrics and all other columns.

    Metrics are computed twice, which is cheaper than shuffling the texts to join the rule results.
    """
    thresholds = compute_thresholds(sketch_signals(measure(docs)), fence_spreads)
    return (
        apply_thresholds(measure(docs), thresholds)
        .filter("kept")
        .drop("base_failed", "failed_rules", "kept")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``METRICS`` columns, computed over each full text.

    Words are split on ASCII whitespace, and blank lines are ignored. Symbols are ``#*$%&|<>``.
    A duplicate line equals an earlier line, and a repeated word belongs to a word trigram that
    occurs more than once in the text. All metrics are 0 for a null or empty text.
    """
    fields = ", ".join(f"{name}: long" for name in METRICS)
    return expand_struct(
        docs, apply_text_udf(_compute_text_metrics, f"struct<{fields}>")
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a sketch per language, source and signal. Results from batches can be unioned."""
    values = F.map_from_arrays(
        F.lit(list(SIGNALS)), F.array(*map(Signal.value, SIGNALS.values()))
    )
    signals = _with_group_keys(metrics).select(
        *_GROUP_KEYS, F.explode(values).alias("signal", "value")
    )
    return quantile_sketch.sketch(signals, ["signal", *_GROUP_KEYS], F.col("value"))


def compute_thresholds(
    sketches: DataFrame, fence_spreads: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return one row per language and source, with the low and high thresholds of every signal.

    The spread is the 1st to 99th percentile range after excluding extreme outliers, clamped between
    ``_MIN_SPREAD`` and ``coarse_spread``, or the interquartile range if that is larger.
    """
    sketches = checkpoint(sketches)
    keys = ["signal", *_GROUP_KEYS]
    q1, q3 = F.col("lower"), F.col("upper")
    coarse_spread = F.coalesce(
        *(
            F.when(F.col("signal") == name, signal.coarse_spread)
            for name, signal in SIGNALS.items()
        )
    )

    def compute_bounds(spread: Column) -> dict[str, Column]:
        margin = fence_spreads * F.greatest(q3 - q1, spread, F.lit(_MIN_SPREAD))
        return {"low": q1 - margin, "high": q3 + margin}

    quartiles = Lookup(_smoothed_quantiles(sketches, _QUARTILES), keys)
    is_inlier = quantile_sketch.bucket_value().between(
        *compute_bounds(coarse_spread).values()
    )
    inliers = checkpoint(
        quartiles.join_to(sketches).filter(is_inlier).select(*sketches.columns)
    )
    quantiles = Lookup(_smoothed_quantiles(inliers, _TAIL_QUANTILES), keys).join_to(
        quartiles.values, "left"
    )
    threshold_cols = (
        F.max(F.when(F.col("signal") == name, bound)).alias(f"_{name}_{side}")
        for name in SIGNALS
        for side, bound in compute_bounds(
            F.least(F.col("top") - F.col("bottom"), coarse_spread)
        ).items()
    )
    return quantiles.groupBy(*_GROUP_KEYS).agg(*threshold_cols)


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or overwrite the ``base_failed``, ``failed_rules`` and ``kept`` columns.

    Regardless of the thresholds, a text fails if it has fewer than ``MIN_WORDS`` words (including
    null and empty texts) or if more than ``MAX_REPEAT_PERCENT`` of its words are repeated. A value
    equal to a threshold passes. A null language or source is treated as an empty string, and groups
    without thresholds are checked against the base rules only.
    """

    def check_rule(name: str, signal: Signal) -> Column:
        too_low = (signal.value() < F.col(f"_{name}_low")) & signal.can_be_too_low
        return F.when(too_low | (signal.value() > F.col(f"_{name}_high")), name)

    failures = F.array(*(check_rule(name, signal) for name, signal in SIGNALS.items()))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        Lookup(thresholds, _GROUP_KEYS)
        .join_to(_with_group_keys(metrics.drop(*thresholds.columns)), "left")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("failed_rules", F.array_compact(failures))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(*thresholds.columns)
    )


def _smoothed_quantiles(
    sketches: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    """Estimate quantiles per signal and group, shrinking small groups to language and corpus."""
    keys = ["signal"]
    smoothed = quantile_sketch.estimate_quantiles(sketches, keys, probabilities)
    for group_key in _GROUP_KEYS:
        parent_quantiles = smoothed.select(
            *keys, *(F.col(name).alias(f"wider_{name}") for name in probabilities)
        )
        group_quantiles = quantile_sketch.estimate_quantiles(
            sketches, [*keys, group_key], probabilities
        )
        weight = F.col("count") / (F.col("count") + _PRIOR_DOCUMENTS)
        weighted_cols = {
            q: weight * F.col(q) + (1 - weight) * F.col(f"wider_{q}")
            for q in probabilities
        }
        smoothed = (
            Lookup(parent_quantiles, keys)
            .join_to(group_quantiles)
            .withColumns(weighted_cols)
        )
        keys = [*keys, group_key]
    return smoothed.select(*keys, *probabilities)


def _with_group_keys(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {key: F.coalesce(key.lstrip("_"), F.lit("")) for key in _GROUP_KEYS}
    )


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    def count_per_text(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts)).astype(np.int64)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(
            row_ids, vocab_values.to_numpy(zero_copy_only=False)[word_ids]
        )

    words, row_ids = split_words(texts)
    word_ids, vocab = dictionary_encode(words)
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = dictionary_encode(lines.flatten().filter(has_word))[0]
    distinct_line_rows = pc.unique(line_ids * len(texts) + line_rows).to_numpy() % len(
        texts
    )
    return to_struct_array(
        n_words=count_per_text(row_ids),
        word_chars=sum_per_text(pc.utf8_length(vocab)),
        n_symbols=pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        n_dup_lines=count_per_text(line_rows) - count_per_text(distinct_line_rows),
        n_repeat_words=count_per_text(
            row_ids[_repeated_trigram_mask(word_ids, row_ids)]
        ),
        n_lines=count_per_text(line_rows),
        n_upper_words=sum_per_text(pc.utf8_is_upper(vocab)),
        n_letterless_words=sum_per_text(
            pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
    )


def _repeated_trigram_mask(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    trigram_ids = row_ids[starts]
    for shift in range(3):
        trigram_ids = dictionary_encode(
            trigram_ids * len(word_ids) + word_ids[starts + shift]
        )[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
