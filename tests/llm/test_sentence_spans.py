"""Test sentence deduplication against a brute-force search over spans of every length."""

import random
import re

from listing_lake.llm import queries
from listing_lake.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm import texts


def brute_force_deduplicate(corpus, rule=SpanRule()):
    seen, deduplicated = set(), []
    for text in corpus:
        delimited = re.sub(
            r"""(?a)(?:[.!?]["'”’»)]*\s|[。！？\n])\s*""", "\\g<0>\uffff", text or ""
        )
        sentences = [sentence for sentence in delimited.split("\uffff") if sentence]
        stripped, removed = [
            sentence.strip(" \t\n\r\v\f") for sentence in sentences
        ], set()
        for start in range(len(stripped)):
            for end in range(start + 1, len(stripped) + 1):
                span = tuple(stripped[start:end])
                min_chars = (
                    rule.min_chars if len(span) >= rule.sentences else rule.long_chars
                )
                if hash(span) in seen and sum(map(len, span)) >= min_chars:
                    removed.update(range(start, end))
                seen.add(hash(span))
        deduplicated.append(
            "".join(s for i, s in enumerate(sentences) if i not in removed)
        )
    return deduplicated


def test_removal_requires_three_sentences_and_100_chars_or_a_long_span(spark):
    def make_span(letter, *sizes):
        return "".join(f"{letter * (size - 1)}. " for size in sizes)

    passages = [
        make_span("a", 30, 30, 40),
        make_span("b", 30, 30, 39),
        make_span("c", 80, 80),
        make_span("d", 80, 79),
    ]
    duplicates = [
        f"Before {n}!\n{passage}After {n}" for n, passage in enumerate(passages)
    ]
    result_df = remove_repeated_spans(texts.documents(spark, passages + duplicates))
    actual = texts.collect_sorted_by_id(
        result_df, "kept_text", "n_sentences", "n_removed", "removed_chars"
    )
    assert [text for text, *_ in actual[:4]] == passages
    assert actual[4:] == [
        ("Before 0!\nAfter 0", 5, 3, 103),
        (duplicates[1], 5, 0, 0),
        ("Before 2!\nAfter 2", 4, 2, 162),
        (duplicates[3], 4, 0, 0),
    ]


def test_minimal_spans_match_brute_force_over_all_spans(spark):
    rng = random.Random(3)
    rule = SpanRule(sentences=3, min_chars=14, long_chars=25)
    fragments = [
        "A. ",
        "Bb!  ",
        "A much longer one?\n",
        "東京。",
        '"Quoted." ',
        "\n",
        "v1.2 ",
    ]
    corpus = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(120)]
    corpus += texts.EDGE_CASE_TEXTS * 2
    result_df = remove_repeated_spans(texts.documents(spark, corpus), rule)
    assert texts.collect_sorted_by_id(
        result_df, "kept_text"
    ) == brute_force_deduplicate(corpus, rule)


def test_query_matches_brute_force(spark, data_dirs):
    corpus = texts.read_table_columns(data_dirs["small"], "documents")["text"]
    actual = texts.collect_sorted_by_id(
        queries.repeated_sentences(spark, data_dirs["small"]), "text"
    )
    assert corpus != actual == brute_force_deduplicate(corpus)
