"""Language identification by selecting the character model with the lowest cross-entropy."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.arrays import dictionary_encode
from listing_lake.llm.batches import map_slices, apply_text_udf, to_struct_array
from listing_lake.llm.expressions import sanitized_text
from listing_lake.llm.kneser_ney import (
    SYMBOL_BITS,
    CharacterModel,
    build_models,
    extract_ngrams,
)
from listing_lake.llm.logistic import Logistic
from listing_lake.workspace import checkpoint

UNDETERMINED = "und"
MIN_SCORE = 0.5

_CALIBRATION_ONE_IN = 10
_DEFAULT_CALIBRATION = Logistic(-1.0, (1.5,))
# A text is out of distribution for a language if its bits per symbol exceed this quantile of the
# language's own texts, plus a margin. Short texts have higher variance, so they get an extra
# allowance that decreases with length.
_ENTROPY_QUANTILE = 0.99
_MARGIN_BITS = 1.0
_ALLOWANCE_BITS = 8.0
_FIT_SCHEMA = "struct<best: long, symbols: long, entropy: double, runner_up: double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and entropy thresholds, plus a margin-to-confidence calibrator."""

    models: dict[str, CharacterModel]
    entropy_limits: list[float]
    trust: Logistic


def fit_languages(docs: DataFrame, max_ngrams: int | None = None) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of every row with a non-null ``lang``.

    Models keep all n-grams unless ``max_ngrams`` caps the size of each. For calibration, a 10%
    holdout set is first scored by models trained on the other 90%. Duplicate texts always fall in
    the same split.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_ONE_IN)) == 0
    examples = docs.filter(F.isnotnull("lang")).select(
        "lang", sanitized_text().alias("text")
    )
    examples = examples.withColumn("aside", is_holdout)
    schema = "lang string, aside boolean, gram long, count long"
    counts = map_slices(examples, "text", _count_ngrams, schema).groupBy(
        "lang", "aside", "gram"
    )
    counts = checkpoint(counts.agg(F.sum("count").alias("count")))

    calibration_models = build_models(counts.filter(~F.col("aside")), max_ngrams)
    predicted = examples.filter("aside").select(
        "lang", _fit(calibration_models).alias("_fit")
    )
    predicted = checkpoint(predicted.filter(F.col("_fit.symbols") > 0))
    correct = F.col("lang") == _best_language(calibration_models)
    quantile = F.percentile_approx(
        F.round(_length_adjusted_entropy(), 1), _ENTROPY_QUANTILE
    )
    limits = dict(
        predicted.filter(correct).groupBy("lang").agg(quantile + _MARGIN_BITS).collect()
    )
    calibrator = _DEFAULT_CALIBRATION.fitted_to_rows(
        predicted, [_log_margin()], correct
    )

    models = build_models(counts, max_ngrams)
    return LanguageIdentifier(
        models, [limits.get(lang, math.inf) for lang in models], calibrator
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``lang_score`` and ``lang_rejected`` columns.

    The score is the probability, from 0 to 1, that the prediction is correct. It is low if the
    runner-up is close or the text is out of distribution for every language. Predictions scoring
    below ``min_score`` are rejected. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if no language was trained. Ties are broken by language name. The result depends
    only on the full text, so duplicate rows get the same result.
    """
    limit = F.get(
        F.lit(np.array(identifier.entropy_limits, float)),
        F.col("_fit.best").cast("int"),
    )
    in_distribution_prob = 1 / (1 + F.exp(8 * (_length_adjusted_entropy() - limit)))
    score = F.zeroifnull(
        identifier.trust.probability([_log_margin()]) * in_distribution_prob
    )
    return (
        docs.withColumn("_fit", _fit(identifier.models))
        .withColumns(
            {"lang_pred": _best_language(identifier.models), "lang_score": score}
        )
        .withColumn("lang_rejected", F.col("lang_score") < min_score)
        .drop("_fit")
    )


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    groups = 2 * dictionary_encode(batch["lang"])[0] + batch["aside"].to_numpy(
        zero_copy_only=False
    )
    for group in np.unique(groups):
        subset = batch.filter(groups == group)
        ngrams, counts = np.unique(
            extract_ngrams(subset["text"])[0].view(np.int64), return_counts=True
        )
        keys = subset.select(["lang", "aside"]).take(np.zeros(len(ngrams), int))
        yield keys.append_column("gram", pa.array(ngrams)).append_column(
            "count", pa.array(counts)
        )


def _fit(models: dict[str, CharacterModel]) -> Column:
    """Return each text's best model index, symbol count, and best and runner-up cross-entropies."""

    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams, offsets = extract_ngrams(texts)
        ngram_indices, distinct_ngrams = dictionary_encode(ngrams)
        lengths = np.diff(offsets)
        non_empty = lengths > 0
        # Two extra rows hold a uniform baseline so that there is always a runner-up.
        entropies = np.full((len(models) + 2, len(texts)), float(SYMBOL_BITS))
        for entropy, model in zip(entropies, models.values(), strict=False):
            bits = model.bits(distinct_ngrams.to_numpy())[ngram_indices]
            entropy[non_empty] = (
                np.add.reduceat(bits, offsets[:-1][non_empty]) / lengths[non_empty]
            )
        best = entropies[: max(len(models), 1)].argmin(axis=0)
        best_entropy = entropies[best, np.arange(len(texts))]
        runner_up = np.maximum(np.sort(entropies, axis=0)[1], best_entropy)
        return to_struct_array(
            best=best, symbols=lengths, entropy=best_entropy, runner_up=runner_up
        )

    return apply_text_udf(score_texts, _FIT_SCHEMA)


def _best_language(models: dict[str, CharacterModel]) -> Column:
    lang = F.get(F.lit([*models, UNDETERMINED]), F.col("_fit.best").cast("int"))
    return F.when(F.col("_fit.symbols") > 0, lang).otherwise(UNDETERMINED)


def _log_margin() -> Column:
    return F.log1p(
        (F.col("_fit.runner_up") - F.col("_fit.entropy")) * F.col("_fit.symbols")
    )


def _length_adjusted_entropy() -> Column:
    return F.col("_fit.entropy") - F.try_divide(
        F.lit(_ALLOWANCE_BITS), F.sqrt("_fit.symbols")
    )
