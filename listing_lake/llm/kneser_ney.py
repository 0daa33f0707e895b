"""Character n-gram models with interpolated Kneser-Ney smoothing, built from Spark counts.

An n-gram packs up to four 16-bit symbols into one integer, with the last symbol in the lowest bits.
A right shift gives its context, and a bit mask gives its lower-order n-gram.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.llm.arrays import to_code_points, lengths_to_offsets, map_code_points
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75

_BOUNDARY = ord(" ")
# Multiplying by an odd number modulo 2**64 is a collision-free hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramTable:
    """A mapping from n-gram to value, stored as two parallel arrays for binary search."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray):
        order = np.argsort(ngrams * _HASH_MULTIPLIER)
        self._hashes = ngrams[order] * _HASH_MULTIPLIER
        self._values = values[order]

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value of each n-gram, or ``default`` if it is missing."""
        if not len(self._hashes):
            return np.full(len(ngrams), default)
        hashes = ngrams * _HASH_MULTIPLIER
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``remainders``).

    Each list holds one table per n-gram order, starting with unigrams.
    """

    shares: list[NgramTable]
    remainders: list[NgramTable]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each n-gram."""
        prob = 0.5**SYMBOL_BITS
        for length, tables in enumerate(
            zip(self.shares, self.remainders, strict=True), start=1
        ):
            (discounted, backoff), ngram = tables, ngrams & np.uint64(
                _ngram_mask(length)
            )
            prob = (
                discounted.get(ngram, 0.0)
                + backoff.get(ngram >> SYMBOL_BITS, 1.0) * prob
            )
        return -np.log2(prob)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of every text, and the offset of each text.

    Symbols are lowercase letters, plus one boundary symbol after each run of letters. A text with
    no letters has no symbols.
    """
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(texts, empty, space)
    )
    symbols = map_code_points(
        code_points, lambda chars: list(map(_encode_character, chars))
    )
    keep = np.flatnonzero((symbols != _BOUNDARY) | (np.roll(symbols, 1) != _BOUNDARY))
    symbols, offsets = symbols[keep], np.searchsorted(keep, lengths_to_offsets(lengths))

    history = np.stack([np.roll(symbols, lag) for lag in range(ORDER)], axis=1).astype(
        "<u2"
    )
    for position in range(ORDER - 2):
        # Mask out context from the previous text, except for its trailing boundary.
        history[
            offsets[:-1][np.diff(offsets) > position] + position, position + 2 :
        ] = 0
    return history.view("<u8").reshape(-1), offsets


def build_models(
    counts: DataFrame, max_ngrams: int | None = None
) -> dict[str, CharacterModel]:
    """Build one model per ``lang`` from the ``count`` of each highest-order ``gram``.

    All n-grams are kept unless ``max_ngrams`` caps the number of non-unigrams per language. The
    probability mass of a pruned n-gram moves to its context's backoff weight, so probabilities
    still sum to 1.
    """
    levels = [counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))]
    for length in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(_ngram_mask(length)).alias("gram")
        levels.append(levels[-1].groupBy("lang", suffix).count())
    levels = (
        level.withColumn("length", F.lit(ORDER - i)) for i, level in enumerate(levels)
    )
    context = Window.partitionBy(
        "lang", "length", F.shiftrightunsigned("gram", SYMBOL_BITS)
    )
    discounted_prob = (F.col("count") - DISCOUNT) / F.sum("count").over(context)
    ngrams = checkpoint(
        reduce(DataFrame.unionByName, levels).withColumn("share", discounted_prob)
    )

    if max_ngrams is not None:
        ngrams = _prune_ngrams(ngrams, max_ngrams)
    table = ngrams.select("lang", "gram", "length", "share").toArrow().sort_by("gram")
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: _build_model(table.filter(pc.field("lang") == lang)) for lang in languages
    }


def _ngram_mask(length: int) -> int:
    return 2 ** (SYMBOL_BITS * length) - 1


def _encode_character(character: str) -> int:
    if not character.isalpha():
        return _BOUNDARY
    code_point = ord(character.lower()[0])
    # Hash the rare letters beyond 16 bits into the surrogate range, which valid text never uses.
    return code_point if code_point < 2**SYMBOL_BITS else 0xD800 + code_point % 0x800


def _prune_ngrams(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep all unigrams and up to ``max_ngrams`` of the most frequent longer n-grams per language.

    N-grams with the same count are kept or dropped together.
    """
    is_higher_order = F.col("length") > 1
    running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("count"))
    )
    by_count = (
        ngrams.filter(is_higher_order)
        .groupBy("lang", "count")
        .agg(F.count("*").alias("grams"))
    )
    keep_flags = by_count.select(
        "lang", "count", (running_total <= max_ngrams).alias("fits")
    )
    return (
        Lookup(keep_flags, ["lang", "count"])
        .join_to(ngrams, "left")
        .filter(~is_higher_order | F.col("fits"))
    )


def _build_model(table: pa.Table) -> CharacterModel:
    model = CharacterModel([], [])
    for length in range(1, ORDER + 1):
        level = table.filter(pc.field("length") == length)
        ngrams = level["gram"].to_numpy().view(np.uint64)
        probs = level["share"].to_numpy()
        contexts, context_indices = np.unique(
            ngrams >> SYMBOL_BITS, return_inverse=True
        )
        model.shares.append(NgramTable(ngrams, probs))
        model.remainders.append(
            NgramTable(contexts, 1 - np.bincount(context_indices, probs))
        )
    return model
