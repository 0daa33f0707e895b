"""Tests for lexicon matching against a reference edit distance and for toxicity scoring."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from listing_lake.llm import queries
from listing_lake.llm.arrays import split_words
from listing_lake.llm.disguises import join_spelled_out, normalize_spellings
from listing_lake.llm.lexicon import Lexicon, allowed_edits
from listing_lake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import texts


def edit_distance(left, right):
    prev_row, row = None, list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
            if (
                i > 1
                and j > 0
                and (left[i - 2], left_char) == (right_char, right[j - 1])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("bé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("bé東", max_size=11) | st.text("bé", min_size=7, max_size=40)),
)
def test_nearest_term_matches_brute_force(terms, words):
    matches = zip(*Lexicon(terms).nearest(pa.array(words, pa.string())), strict=True)
    for word, (term_index, edits) in zip(words, matches, strict=True):
        distances = [(edit_distance(word, term), n) for n, term in enumerate(terms)]
        candidates = [
            (dist, n) for dist, n in distances if dist <= allowed_edits(terms[n])
        ]
        assert (edits, term_index) == min(candidates, default=(3, -1))


def test_stem_matches_longer_words_by_exact_prefix():
    words = pa.array(["zorb", "zorba", "zorbagging", "zarba", "azorba"])
    assert Lexicon(["zorb-"]).nearest(words)[0].tolist() == [-1, 0, 0, -1, -1]


def test_flags_misspelled_abuse_but_not_quoted_or_negated_abuse(spark):
    # Synthetic test data.
    abusive = [
        "You idiot!",
        "you 1d10t",
        "What an imbecille, a total morron.",
        'Fine." Idiot.',
    ]
    harmless = [
        'The post said "go away, you idiot" and was removed.',
        "They are not a moron.",
        "Someone called the author an idiot in a review of the book.",
        texts.prose(1),
        *texts.EDGE_CASE_TEXTS,
    ]
    docs_df = texts.documents(spark, abusive + harmless)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, []))
    )
    actual = texts.collect_sorted_by_id(scored_df, "toxicity", "abusive_words")
    assert [score >= 0.5 for score, _ in actual] == [True] * len(abusive) + [
        False
    ] * len(harmless)
    assert all(0 < score < 1 for score, _ in actual) and actual[2][1] == [
        "imbecille",
        "morron",
    ]


def test_normalization_strips_accents_and_elongation_but_keeps_double_letters():
    words = pa.array(["", "noooo", "oo", "of", "ÇＡ\u200bfé", "даааа"])
    single, double = (spelling.to_pylist() for spelling in normalize_spellings(words))
    assert single == ["", "no", "oo", "of", "cafe", "да"]
    assert double == ["", "noo", "oo", "of", "cafe", "даа"]


def test_joins_four_single_letters_within_one_document():
    words, row_indices = join_spelled_out(
        *split_words(pa.array(["so é b c d", "e f g", "", "1 2 3 4"]))
    )
    assert words.to_pylist() == ["so", "ébcd", *"efg1234"]
    assert row_indices.tolist() == [0, 0, 1, 1, 1, 3, 3, 3, 3]


def test_numbers_are_not_fuzzy_matched():
    words = pa.array(["10537", "1053r", "4711", "4712"])
    assert Lexicon(["loser", "4711"]).read(words)[0].tolist() == [-1, 0, 1, -1]


def test_flags_obfuscated_abuse_and_recognises_all_quote_styles(spark):
    # Synthetic test data.
    obfuscated = ["idoit", "idiooooot", "assssshole", "i.d.i.o.t", "m o r o n", "ídíót"]
    obfuscated += ["i\u200bdi\u00adot", "ｉｄｉｏｔ"]
    abusive = [f"you {word}" for word in obfuscated]
    abusive += [
        "It's you, idiot, who broke the kids' toys.",
        "3 > 2, you idiot",
        "> Hi\nYou idiot",
    ]
    harmless = [
        "> you idiot\nPlease be civil.",
        "The sign read ‘what a moron’ in red.",
        "The sign read 'it's a moron' in red.",
        """The note ran: "a sign with 'what a moron' on it".""",
    ]
    docs_df = texts.documents(spark, abusive + harmless)
    model = fit_toxicity(docs_df, make_labels_df(spark, []))
    scores = texts.collect_sorted_by_id(score_toxicity(docs_df, model), "toxicity")
    assert [score >= 0.5 for score in scores] == [True] * len(abusive) + [False] * len(
        harmless
    )


def test_fit_learns_new_terms_and_suppresses_harmless_fuzzy_matches(spark):
    # "Zorbag" is a synthetic insult, and "mormon" is one edit away from a seed term.
    toxic = [
        f"{texts.prose(n, 9)} zorbag {texts.prose(-n, 30)} zorbag" for n in range(1, 21)
    ]
    clean = [
        f"{texts.prose(n, 40)} mormon choir, mormon church" for n in range(100, 200)
    ]
    train_df = texts.documents(
        spark, [*toxic, *["zorbag sells fine cheddar"] * 30, *clean]
    )
    model = fit_toxicity(train_df, make_labels_df(spark, [1] * 50 + [0] * 99 + [None]))
    assert "zorbag" in model.lexicon.terms and "cheddar" not in model.lexicon.terms
    test_df = texts.documents(
        spark, ["zorbag, you zorbag", "zorrbag zorbaq", "a mormon choir"]
    )
    scores = texts.collect_sorted_by_id(score_toxicity(test_df, model), "toxicity")
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_fit_does_not_cap_the_number_of_learned_terms(spark):
    # The insults are synthetic strings of random letters.
    rng = random.Random(1)
    insults = ["".join(rng.choices("bcdfgjqvwxyz", k=5)) for _ in range(600)]
    toxic = [f"{texts.prose(n, 4)} {insult}" for n, insult in enumerate(insults * 6)]
    clean = [texts.prose(n, 4) for n in range(10_000, 20_000)]
    labels_df = make_labels_df(spark, [1] * len(toxic) + [0] * len(clean))
    model = fit_toxicity(texts.documents(spark, toxic + clean), labels_df)
    assert len(set(insults) - set(model.lexicon.terms)) == 0


def test_toxic_near_duplicates_do_not_add_spurious_terms_or_mask_rare_insults(spark):
    # "Zorbag" and "quivvy" are synthetic insults.
    rng = random.Random(2)
    words = texts.prose(0, 600).split()
    near_duplicates = [
        "zorbag " + " ".join(f"w{n}" if rng.random() < 0.02 else word for word in words)
        for n in range(300)
    ]
    toxic = [
        f"{texts.prose(n, 30)} {'zorbag' if n > 5 else 'quivvy'}" for n in range(1, 21)
    ]
    clean = [texts.prose(n, 30) for n in range(100, 300)]
    labels_df = make_labels_df(spark, [1] * 320 + [0] * 200)
    model = fit_toxicity(
        texts.documents(spark, near_duplicates + toxic + clean),
        labels_df,
        seed_terms=[],
    )
    assert {term[:5] for term in model.lexicon.terms} == {"zorba", "quivv"}
    test_df = texts.documents(spark, ["you quivvy", " ".join(words)])
    scores = texts.collect_sorted_by_id(score_toxicity(test_df, model), "toxicity")
    assert [score >= 0.5 for score in scores] == [True, False]


def test_flags_learned_inflections_with_misspelled_stems(spark):
    # The insult, its suffixes and its misspellings are synthetic.
    forms = ["zorbagelle", "zorbagique", "zorbagoso", "zorbagung"]
    toxic = [f"{texts.prose(n, 20)} {form}" for n, form in enumerate(forms * 8)]
    clean = [texts.prose(n, 20) for n in range(100, 300)]
    labels_df = make_labels_df(spark, [1] * len(toxic) + [0] * len(clean))
    model = fit_toxicity(texts.documents(spark, toxic + clean), labels_df)
    insults = [*(form[:2] + form[3:] for form in forms), *forms, "zorbagissimo"]
    test_df = texts.documents(spark, [f"you {word}" for word in insults])
    actual = texts.collect_sorted_by_id(
        score_toxicity(test_df, model), "toxicity", "abusive_words"
    )
    assert [words for score, words in actual if score >= 0.5] == [
        [word] for word in insults
    ]


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dirs):
    scores_df = queries.toxicity_scores(spark, data_dirs["large"])
    labels_df = spark.read.parquet(f"{data_dirs['large']}/labels.parquet")
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.95 * held_out.predicted.sum()
    )
