"""Benchmark decontamination of training documents using spaced seeds and native Spark functions.

A mask is applied at every position of a text, and the tokens at its 1 bits are hashed into a seed.
Tokens at its 0 bits are ignored, so the seed tolerates substitutions there. A seed shared by a
document and a benchmark item gives a candidate alignment, which is then verified token by token
around the hits.

A seed is hot if it occurs many times in the benchmark, as template wording does. Joining on it
would pair every such item with every document containing the phrase. Instead, the surrounding
windows are reseeded with exact masks, which ignore only as many tokens as may be substituted.
Matching seeds then imply an overlap, so a document joins only to items it actually overlaps. If
only the contamination status is needed, one item per seed is enough.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.expressions import (
    DOCUMENT_KEY,
    index_range,
    with_document_key,
    let,
    sanitized_text,
)
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint

# Seeds with more occurrences than this are hot keys. Affects performance only, never the result.
PLACES_PER_SEED = 16


def _set_bit_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive tokens with up to ``substitutions`` mismatches.

    Tokens are lowercased runs of letters and digits. An item shorter than the window must match
    exactly and in full. An item shorter than every mask never matches, since it could occur by
    chance. Mask sets that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        placements = [
            {shift + i for i in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask tolerates substitutions at positions {substituted}"
                )

    @property
    def slack(self) -> int:
        """The maximum offset, in tokens, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))

    def exact_masks(self) -> list[str]:
        """Return a mask for each set of substituted positions and each short item length."""
        positions = range(self.window)
        choices = combinations(positions, self.substitutions)
        spaced = [
            "".join("0" if i in ignored else "1" for i in positions)
            for ignored in choices
        ]
        return spaced + [
            "1" * length for length in range(self.window - self.slack, self.window)
        ]


def find_overlaps(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add or replace the ``contaminated`` flag and the sorted ``overlaps`` array.

    Each overlap holds the ``item_id``, the document token range from ``start`` to ``end``
    (exclusive) spanned by the matching windows, and the number of ``matched`` tokens in them. A
    window that matches several items, or several positions in one item, counts for each. Identical
    overlaps are deduplicated.

    Null or empty texts in ``docs`` or ``items`` never match. Rows with null or duplicate ids are
    evaluated on their own text, and a duplicate item is reported once per distinct id.
    """
    docs = with_document_key(docs).drop("overlaps")
    return (
        docs.join(_collect_overlaps(docs, items, rule), DOCUMENT_KEY, "left")
        .withColumn("contaminated", F.isnotnull("overlaps"))
        .withColumn("overlaps", F.coalesce("overlaps", F.array()))
        .drop(*DOCUMENT_KEY)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_overlaps`` would flag and return the rest unchanged."""
    docs = with_document_key(docs)
    verified = _find_verified_overlaps(docs, items, rule, every_item=False)
    contaminated = Lookup(verified.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY)
    return contaminated.join_to(docs, "left_anti").drop(*DOCUMENT_KEY)


def _collect_overlaps(
    docs: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the document key and ``overlaps`` array of each contaminated document."""
    ids = Lookup(
        items.select("item_id", F.xxhash64("text").alias("item")).distinct(), ["item"]
    )
    overlap = F.struct("item_id", "start", "end", "matched")
    matches = ids.join_to(_find_verified_overlaps(docs, items, rule, every_item=True))
    return matches.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(overlap)).alias("overlaps")
    )


def _find_verified_overlaps(
    docs: DataFrame, items: DataFrame, rule: OverlapRule, every_item: bool
) -> DataFrame:
    """Return one row per overlap between a document and an ``item`` (the hash of a distinct text).

    If ``every_item`` is false, the only guarantee is at least one row per contaminated document.
    """
    docs = docs.select(*DOCUMENT_KEY, "text")
    items = Lookup(
        items.select("text").distinct().withColumn("item", F.xxhash64("text")), ["item"]
    )
    alignment = F.struct("item", "shift", "first_hit", "last_hit")
    by_doc = _find_candidate_alignments(docs, items.values, rule, every_item).groupBy(
        *DOCUMENT_KEY
    )
    candidates = _join_texts(
        by_doc.agg(F.collect_list(alignment).alias("wanted")), docs, DOCUMENT_KEY
    )

    # Tokenize each candidate document once, then slice out the span that each alignment needs.
    def extract_spans(tokens: Column) -> Column:
        return F.transform(
            "wanted", lambda alignment: _add_aligned_tokens(tokens, alignment, rule)
        )

    aligned = items.join_to(
        candidates.select(*DOCUMENT_KEY, F.inline(let(_tokenize(), extract_spans)))
    )
    windows = let(
        _tokenize(), lambda item_tokens: _find_matching_windows(item_tokens, rule)
    )
    return aligned.select(*DOCUMENT_KEY, "item", F.inline(let(windows, _merge_windows)))


def _find_candidate_alignments(
    docs: DataFrame, items: DataFrame, rule: OverlapRule, every_item: bool
) -> DataFrame:
    """Return each candidate ``item`` with its document offset (``shift``) and first and last hit."""

    def join_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
        index = Lookup(
            item_seeds.withColumnRenamed("position", "item_position"), ["seed"]
        )
        shift = (F.col("position") - F.zeroifnull("item_position")).alias("shift")
        bounds = F.min("position").alias("first_hit"), F.max("position").alias(
            "last_hit"
        )
        return checkpoint(
            index.join_to(doc_seeds).groupBy(*DOCUMENT_KEY, "item", shift).agg(*bounds)
        )

    doc_seeds = _generate_seeds(docs, DOCUMENT_KEY, rule)
    item_seeds = _generate_seeds(items, ["item"], rule)
    counts = item_seeds.groupBy("seed").count()
    hot_seeds = Lookup(
        counts.filter(F.col("count") > PLACES_PER_SEED).select("seed"), ["seed"]
    )
    if not hot_seeds.count:
        return join_seeds(doc_seeds, item_seeds)

    # Join each hot seed once, with a null item, just to record its positions in the documents.
    rare_seeds = hot_seeds.join_to(item_seeds, "left_anti")
    hits = join_seeds(
        doc_seeds, rare_seeds.unionByName(hot_seeds.values, allowMissingColumns=True)
    )
    hot_hits = hits.filter(F.isnull("item")).withColumnRenamed("first_hit", "position")
    doc_windows = _generate_exact_seeds(docs, hot_hits, DOCUMENT_KEY, rule).drop(
        "passage"
    )
    item_windows = _generate_exact_seeds(
        items, hot_seeds.join_to(item_seeds, "left_semi"), ["item"], rule
    )
    item_windows = item_windows.filter("whole")
    if every_item:
        # Deduplicate identical windows by passage hash to avoid a masks-by-items join fan-out.
        passages = Lookup(item_windows.select("seed", "passage").distinct(), ["seed"])
        passage = F.col("passage").alias("seed")
        doc_passages = passages.join_to(doc_windows).select(
            *DOCUMENT_KEY, "position", passage
        )
        item_passages = item_windows.select("item", "position", passage)
        exact_hits = join_seeds(doc_passages.distinct(), item_passages.distinct())
    else:
        first = F.min(F.struct("item", "position")).alias("first")
        first_per_seed = (
            item_windows.groupBy("seed").agg(first).select("seed", "first.*")
        )
        exact_hits = join_seeds(doc_windows, first_per_seed)
    return (
        hits.filter(F.isnotnull("item"))
        .unionByName(exact_hits)
        .groupBy(*DOCUMENT_KEY, "item", "shift")
        .agg(F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit"))
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(sanitized_text()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def _hash_tokens() -> Column:
    return F.transform(_tokenize(), lambda token: F.xxhash64(token))


def _join_texts(rows: DataFrame, texts: DataFrame, key: list[str]) -> DataFrame:
    """Join rows with unique keys to their texts, pruning with a semi join before the shuffle."""
    return Lookup(rows.select(*key), key).join_to(texts, "left_semi").join(rows, key)


def _generate_seeds(texts: DataFrame, key: list[str], rule: OverlapRule) -> DataFrame:
    """Generate a ``seed`` for each mask at every ``position`` where it fits within the text."""
    hashes = F.col("hashes")
    position = F.col("position")

    def build_seed(mask_id: int, mask: str) -> Column:
        selected = (hashes[position + i] for i in _set_bit_positions(mask))
        return F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(F.lit(mask_id), *selected),
        )

    positions = index_range(F.size(hashes) - min(map(len, rule.masks)) + 1)
    seeds = [build_seed(mask_id, mask) for mask_id, mask in enumerate(rule.masks)]
    return (
        texts.select(*key, _hash_tokens().alias("hashes"))
        .select(*key, hashes, F.explode(positions).alias("position"))
        .select(*key, position, F.stack(F.lit(len(seeds)), *seeds).alias("seed"))
        .filter(F.isnotnull("seed"))
    )


def _generate_exact_seeds(
    texts: DataFrame, hot_positions: DataFrame, key: list[str], rule: OverlapRule
) -> DataFrame:
    """Generate a ``seed`` per exact mask for each window containing a seed in ``hot_positions``.

    ``position`` is the start of the window and ``passage`` is a hash of all its tokens. ``whole``
    is true if the mask covers a full window, or all of a shorter text.
    """
    position = F.col("position")
    hashes = F.col("hashes")
    mask = F.col("mask")

    def extract_windows(tokens: Column) -> Column:
        def build_window(start: Column) -> Column:
            window_hashes = F.slice(tokens, start + 1, rule.window)
            return F.struct(start.alias("position"), window_hashes.alias("hashes"))

        return F.transform("starts", build_window)

    start = F.explode(F.sequence(F.greatest(position - rule.slack, F.lit(0)), position))
    starts_by_key = hot_positions.select(*key, start.alias("start")).groupBy(*key)
    selected = (
        F.when(mask.substr(i + 1, 1) == "1", F.get(hashes, i))
        for i in range(rule.window)
    )
    is_complete = (F.length(mask) == rule.window) | (
        (position == 0) & (F.length(mask) == F.size(hashes))
    )
    return (
        _join_texts(
            starts_by_key.agg(F.collect_set("start").alias("starts")), texts, key
        )
        .select(
            *texts.drop("text").columns, F.inline(let(_hash_tokens(), extract_windows))
        )
        .withColumn("mask", F.explode(F.lit(rule.exact_masks())))
        .filter(F.length(mask) <= F.size(hashes))
        .withColumns({"seed": F.xxhash64(mask, *selected), "whole": is_complete})
        .withColumn("passage", F.xxhash64(hashes))
        .drop("hashes", "mask")
    )


def _add_aligned_tokens(tokens: Column, alignment: Column, rule: OverlapRule) -> Column:
    """Add the document token span around the hits (``beside``) and its start index (``first``)."""
    span_start = F.greatest(alignment.first_hit - rule.slack, alignment.shift, F.lit(0))
    span_tokens = F.slice(
        tokens, span_start + 1, alignment.last_hit + rule.window - span_start
    )
    return alignment.withField("first", span_start).withField("beside", span_tokens)


def _find_matching_windows(item_tokens: Column, rule: OverlapRule) -> Column:
    """Return the windows where the item matches the document span ``beside`` under ``rule``."""
    span_start = F.col("first")
    item_offset = F.col("first") - F.col("shift")
    length = F.least(F.size(item_tokens), F.lit(rule.window))
    min_matches = F.when(length == rule.window, length - rule.substitutions).otherwise(
        length
    )

    def build_window(matches: Column, i: Column) -> Column:
        return F.struct(
            (span_start + i).alias("start"),
            (span_start + i + length).alias("end"),
            F.array_compact(F.slice(matches, i + 1, length)).alias("matches"),
        )

    def match_token(token: Column, i: Column) -> Column:
        return F.when(token == F.get(item_tokens, item_offset + i), span_start + i)

    starts = index_range(
        F.least(F.size("beside"), F.size(item_tokens) - item_offset) - length + 1
    )
    windows = let(
        F.transform("beside", match_token),
        lambda matches: F.transform(starts, lambda i: build_window(matches, i)),
    )
    return F.filter(windows, lambda window: F.size(window.matches) >= min_matches)


def _merge_windows(windows: Column) -> Column:
    """Merge an alignment's windows into an array of one overlap, empty if there are no windows."""
    overlap = F.struct(
        F.array_min(windows["start"]).alias("start"),
        F.array_max(windows["end"]).alias("end"),
        F.size(F.array_distinct(F.flatten(windows["matches"]))).alias("matched"),
    )
    return F.filter(F.array(overlap), lambda merged: merged.matched > 0)
