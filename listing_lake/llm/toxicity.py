"""Toxicity scoring with fuzzy, context-aware lexicon matching.

A hit is a word within a small edit distance of a lexicon term. Each hit is weighted by its context
to distinguish abuse from quoted or reported speech. Labelled documents are used to learn additional
terms in any language, the reliability of each term at each edit distance, and a classifier that
combines the hits into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.arrays import dictionary_encode, lengths_to_offsets, split_words
from listing_lake.llm.batches import map_slices, apply_text_udf, to_struct_array
from listing_lake.llm.disguises import join_spelled_out
from listing_lake.llm.expressions import sanitized_text
from listing_lake.llm.lexicon import (
    SUFFIX_WILDCARD,
    MAX_TERM_LENGTH,
    MAX_EDITS,
    Lexicon,
)
from listing_lake.llm.logistic import Logistic
from listing_lake.llm.near_copies import with_duplicate_group
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import staged, temporary_folder

THRESHOLD = 0.5
# Common English insults, which are matched even without labelled data.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
)

# Cues for reported speech, negation and direct address. Each entry holds the cue words, the window
# size in words before and after a hit, and the adjustment to the hit's abuse weight.
_CONTEXT_CUES = (
    (
        "called calling calls insult phrase quote quoted said says slur term word wrote",
        6,
        4,
        -0.5,
    ),
    ("aren isn never nobody not wasn", 3, 0, -0.5),
    ("u ur you your yourself", 4, 2, 0.25),
)
_QUOTED_WEIGHT = -0.75
_MAX_QUOTATION_WORDS = 40
_QUOTE = '"'
# Match quoted reply lines and single-quoted text. Unlike apostrophes, single quotes appear outside
# words and in pairs. Each pattern has its own marker so that quotations can be nested.
_QUOTATION_PATTERNS = {
    "\x01": r"(?m)^ *> (.+)",
    "\x02": r"\B['‘‚‹]((?:[^'‘’›\n]|\b['’]\b)+)['’‘›]\B",
}
_QUOTE_MARKERS = _QUOTE + "".join(_QUOTATION_PATTERNS)

_FORMS_PER_TERM = MAX_EDITS + 1
_STRENGTH_THRESHOLD = 0.25
_STEM_LENGTHS = (5, 7)
_MIN_SUPPORT = 3
_MIN_SIGNIFICANCE = 6.0
_PRIOR_DOCUMENTS = 4
_DEFAULT_CLASSIFIER = Logistic(-3.5, (1.5, 1.5, 1.0, 0.0))
_HIT_SCHEMA = "struct<word: string, form: long, abuse: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the strength of each form (a term at an edit distance), and a classifier."""

    lexicon: Lexicon
    strengths: np.ndarray
    combination: Logistic


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, seed_terms: Sequence[str] = SEED_TERMS
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The lexicon contains the seed terms and all predictive terms. When selecting and weighting
    terms, exact and near duplicates count once per label. Null ids and null labels are ignored,
    and an id with conflicting labels is toxic. Without labels, only the seed terms are used.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = Lookup(doc_labels.agg((F.max("toxic") > 0).alias("toxic")), ["doc_id"])
    examples = doc_labels.join_to(
        docs.select("doc_id", sanitized_text().alias("text"))
    ).drop("doc_id")
    with temporary_folder(docs.sparkSession, "labelled") as folder:
        examples = with_duplicate_group(staged(examples, folder))
        n_toxic, n_total = examples.agg(*_count_distinct_examples()).first()
        base_rate = (n_toxic + 0.2) / (n_total + 2)
        learned_terms = _select_predictive_terms(examples, base_rate)
        lexicon = Lexicon(list(dict.fromkeys([*seed_terms, *learned_terms])))
        matched = staged(
            examples.withColumn("_matches", _matches(lexicon)).drop("text"), folder
        )
        strengths = _estimate_form_strengths(
            matched, lexicon, np.isin(lexicon.terms, seed_terms), base_rate
        )
        classifier = _DEFAULT_CLASSIFIER.fitted_to_rows(
            matched, _build_features(strengths), F.col("toxic")
        )
    return ToxicityModel(lexicon, strengths, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the ``toxicity`` (0 to 1) and ``abusive_words`` columns.

    The score depends only on the full text, so duplicate rows get the same score and ids may be
    null. Null or empty text scores the same as any text without hits.
    """
    strong_hits = F.filter(
        "_matches.hits",
        lambda hit: _hit_abuse_score(hit, model.strengths) > _STRENGTH_THRESHOLD,
    )
    output_columns = {
        "toxicity": model.combination.probability(_build_features(model.strengths)),
        "abusive_words": F.array_distinct(strong_hits["word"]),
    }
    matched = docs.withColumn("_matches", _matches(model.lexicon))
    return matched.withColumns(output_columns).drop("_matches")


class _TokenizedTexts:
    """Dictionary-encoded tokens (words and quote markers) for a batch of texts."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), '["“”„«»]', f" {_QUOTE} "
        )
        for marker, pattern in _QUOTATION_PATTERNS.items():
            normalized = pc.replace_substring_regex(
                normalized, pattern, rf" {marker} \1 {marker} "
            )
        normalized = pc.replace_substring_regex(
            normalized, rf"[^\pL\pM\pN\p{{Cf}}\s{_QUOTE_MARKERS}@$*]+", " "
        )
        tokens, self.rows = join_spelled_out(*split_words(normalized))
        raw_ids, raw_vocabulary = dictionary_encode(tokens)
        trimmed_ids, self.distinct = dictionary_encode(
            pc.utf8_ltrim(pc.utf8_rtrim(raw_vocabulary, "@$*"), "@*")
        )
        self.ids = trimmed_ids[raw_ids]
        self.offsets = lengths_to_offsets(np.bincount(self.rows, minlength=len(texts)))

    def possible_terms(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield token positions, term ids and vocabulary for whole words and each stem length."""
        yield np.arange(len(self.ids)), self.ids, self.distinct
        for stem_length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self.distinct, 0, stem_length)
            stem_ids, stems = dictionary_encode(
                pc.utf8_rpad(prefixes, stem_length + 1, SUFFIX_WILDCARD)
            )
            positions = np.flatnonzero(
                (pc.utf8_length(self.distinct).to_numpy() > stem_length)[self.ids]
            )
            yield positions, stem_ids[self.ids[positions]], stems

    def places_of(self, targets: list[str]) -> np.ndarray:
        """Return the positions of all tokens that match one of ``targets``."""
        is_target = pc.is_in(self.distinct, pa.array(targets)).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(is_target[self.ids])

    def count_around(
        self, positions: np.ndarray, centers: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        """Count the ``positions`` in a window around each of ``centers``, within the same text."""
        start = np.maximum(centers - before, self.offsets[self.rows[centers]])
        end = np.minimum(centers + after + 1, self.offsets[self.rows[centers] + 1])
        return np.searchsorted(positions, end) - np.searchsorted(positions, start)


def _matches(lexicon: Lexicon) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        tokens = _TokenizedTexts(texts)
        term_ids, edits = lexicon.read(tokens.distinct)
        hit_positions = np.flatnonzero(term_ids[tokens.ids] >= 0)
        token_ids = tokens.ids[hit_positions]
        hits = to_struct_array(
            word=tokens.distinct.take(token_ids),
            form=term_ids[token_ids] * _FORMS_PER_TERM + edits[token_ids],
            abuse=_compute_abuse_weights(tokens, hit_positions),
        )
        offsets = np.searchsorted(hit_positions, tokens.offsets).astype(np.int32)
        hits_per_text = pa.ListArray.from_arrays(offsets, hits)
        return to_struct_array(n_words=np.diff(tokens.offsets), hits=hits_per_text)

    return apply_text_udf(
        match_batch, f"struct<n_words: long, hits: array<{_HIT_SCHEMA}>>"
    )


def _compute_abuse_weights(
    tokens: _TokenizedTexts, hit_positions: np.ndarray
) -> np.ndarray:
    """Weight each hit from 1 (direct use) down to 0 (quoted, reported or negated)."""
    is_quoted = np.zeros(len(hit_positions), bool)
    for marker in _QUOTE_MARKERS:
        quote_positions = tokens.places_of([marker])
        is_quoted |= (
            (
                tokens.count_around(quote_positions, hit_positions, len(tokens.ids), 0)
                % 2
                == 1
            )
            & (
                tokens.count_around(
                    quote_positions, hit_positions, _MAX_QUOTATION_WORDS, 0
                )
                > 0
            )
            & (
                tokens.count_around(
                    quote_positions, hit_positions, 0, _MAX_QUOTATION_WORDS
                )
                > 0
            )
        )
    abuse_weights = 1 + _QUOTED_WEIGHT * is_quoted
    for cues, before, after, weight in _CONTEXT_CUES:
        abuse_weights += weight * (
            tokens.count_around(
                tokens.places_of(cues.split()), hit_positions, before, after
            )
            > 0
        )
    return abuse_weights.clip(0, 1)


def _count_distinct_examples() -> tuple[Column, Column]:
    """Return toxic and total example counts, counting each duplicate group once per label."""

    def count_where(condition: Column) -> Column:
        n_groups = F.count_distinct(F.when(condition, F.col("group")))
        return n_groups + F.count_if(condition & F.isnull("group"))

    n_toxic = count_where(F.col("toxic"))
    return n_toxic, n_toxic + count_where(~F.col("toxic"))


def _select_predictive_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return the words and stems significantly associated with toxicity, most significant first.

    A term's support is its toxic document count, with each duplicate group counted once, capped at
    its number of distinct (previous word, next word) contexts in those documents. This stops a
    heavily duplicated toxic text or a shared passage from making all its rare words look abusive.
    """

    def count_documents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _TokenizedTexts(batch["text"])
        is_toxic = np.asarray(batch["toxic"])
        for positions, term_ids, terms in tokens.possible_terms():
            pairs = pc.unique(term_ids * len(batch) + tokens.rows[positions])
            term_ids, rows = np.divmod(pairs.to_numpy(), len(batch))
            n_toxic = np.bincount(term_ids[is_toxic[rows]], minlength=len(terms))
            n_clean = np.bincount(term_ids, minlength=len(terms)) - n_toxic
            counts = pa.record_batch(
                {"word": terms, "toxic": n_toxic, "clean": n_clean}
            )
            yield counts.filter(n_toxic + n_clean > 0)

    def extract_group_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _TokenizedTexts(batch["text"])
        group_labels = batch.select(["group", "toxic"])
        for positions, term_ids, terms in tokens.possible_terms():
            pairs = pc.unique(term_ids * len(batch) + tokens.rows[positions])
            term_ids, rows = np.divmod(pairs.to_numpy(), len(batch))
            yield group_labels.take(rows).append_column("word", terms.take(term_ids))

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _TokenizedTexts(batch["text"])
        for positions, term_ids, terms in tokens.possible_terms():
            before = np.maximum(positions - 1, tokens.offsets[tokens.rows[positions]])
            after = np.minimum(
                positions + 1, tokens.offsets[tokens.rows[positions] + 1] - 1
            )
            context_words = (
                tokens.distinct.take(tokens.ids[indices]) for indices in (before, after)
            )
            yield pa.record_batch(
                [terms.take(term_ids), *context_words], ["word", "before", "after"]
            )

    singletons = examples.filter(F.isnull("group"))
    duplicates = examples.filter(F.isnotnull("group"))
    group_terms = map_slices(
        duplicates,
        "text",
        extract_group_terms,
        "group long, toxic boolean, word string",
    )
    label = F.col("toxic").cast("long")
    document_counts = (
        map_slices(
            singletons, "text", count_documents, "word string, toxic long, clean long"
        )
        .union(group_terms.distinct().select("word", label, 1 - label))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (F.col("toxic") >= _MIN_SUPPORT)
            & F.length("word").between(2, MAX_TERM_LENGTH)
        )
    )
    schema = "word string, before string, after string"
    context_counts = (
        map_slices(examples.filter("toxic"), "text", extract_contexts, schema)
        .groupBy("word")
        .agg(F.count_distinct(F.xxhash64("before", "after")).alias("contexts"))
    )
    support = F.least("toxic", "contexts")
    n_clean = F.col("clean")
    precision = support / (support + n_clean)
    log_likelihood_ratio = support * F.log(precision / base_rate)
    log_likelihood_ratio += F.zeroifnull(
        n_clean * F.log((1 - precision) / (1 - base_rate))
    )
    is_candidate = (support >= _MIN_SUPPORT) & (precision > (1 + base_rate) / 2)
    predictive_terms = document_counts.join(context_counts, "word").filter(
        is_candidate & (log_likelihood_ratio > _MIN_SIGNIFICANCE)
    )
    # Sorting by word descending ranks a whole word ahead of its stem when their scores tie.
    ranked = predictive_terms.orderBy(F.desc(log_likelihood_ratio), F.desc("word"))
    return [row.word for row in ranked.collect()]


def _estimate_form_strengths(
    matched: DataFrame, lexicon: Lexicon, is_seed: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate each form's toxicity lift, smoothing rare forms towards the form one edit closer."""
    abusive_forms = F.array_distinct(
        F.filter("_matches.hits", lambda hit: hit.abuse > 0.5)["form"]
    )
    by_form = matched.select(
        "toxic", "group", F.explode(abusive_forms).alias("form")
    ).groupBy("form")
    n_toxic, n_total = np.zeros((2, len(is_seed), _FORMS_PER_TERM))
    for form, *counts in by_form.agg(*_count_distinct_examples()).collect():
        n_toxic.flat[form], n_total.flat[form] = counts

    # A stem shadows exact matches of later terms, so use its counts to smooth their misspellings.
    resolved_ids = lexicon.nearest(pa.array(lexicon.terms, pa.string()), max_edits=0)[0]
    term_ids = np.flatnonzero(resolved_ids >= 0)
    n_toxic[term_ids, 0], n_total[term_ids, 0] = (
        n_toxic[resolved_ids[term_ids], 0],
        n_total[resolved_ids[term_ids], 0],
    )

    strengths = np.zeros_like(n_total)
    prior = np.where(is_seed, 0.95, 0.4)
    for edits in range(_FORMS_PER_TERM):
        excess = (n_toxic[:, edits] - base_rate * n_total[:, edits]) / (1 - base_rate)
        lift = (excess + _PRIOR_DOCUMENTS * prior) / (
            n_total[:, edits] + _PRIOR_DOCUMENTS
        )
        strengths[:, edits] = lift.clip(0, 1) ** 2
        prior = 0.9 * strengths[:, edits]
    return strengths.reshape(-1)


def _hit_strength(hit: Column, strengths: np.ndarray) -> Column:
    return F.lit(strengths)[hit.form.cast("int")]


def _hit_abuse_score(hit: Column, strengths: np.ndarray) -> Column:
    return _hit_strength(hit, strengths) * hit.abuse**2


def _build_features(strengths: np.ndarray) -> list[Column]:
    """Build the features: total abuse, abuse density, maximum abuse and non-abusive mentions."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    abuse_scores = F.transform(
        "_matches.hits", lambda hit: _hit_abuse_score(hit, strengths)
    )
    mention_scores = F.transform(
        "_matches.hits", lambda hit: _hit_strength(hit, strengths) * (1 - hit.abuse)
    )
    return [
        F.log1p(sum_array(abuse_scores)),
        F.log1p(100 * sum_array(abuse_scores) / (F.col("_matches.n_words") + 10)),
        F.zeroifnull(F.array_max(abuse_scores)),
        F.log1p(sum_array(mention_scores)),
    ]
