"""Test how every operator handles nulls, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from listing_lake.llm import (
    bpe,
    decontamination,
    language_id,
    pii,
    quality,
    sentence_spans,
    simhash,
    suffix_dedup,
    toxicity,
)
from tests.llm import texts

# Operators keyed by one of their output columns.
OPERATORS = {
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(
            docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
        ),
    ),
    "kept_text": sentence_spans.remove_repeated_spans,
    "token_ids": lambda docs: bpe.encode(docs, bpe.Vocabulary.load()),
    "lang_pred": lambda docs: language_id.identify_languages(
        docs, language_id.fit_languages(docs)
    ),
    "removed": suffix_dedup.remove_repeated_bytes,
    "kept": quality.apply_quality_rules,
    "fingerprint": simhash.near_duplicate_groups,
    "personal_data": lambda docs: pii.detect_pii(docs, pii.fit_pii_models(docs)),
    "overlaps": lambda docs: decontamination.find_overlaps(
        docs, docs.filter("n_chars < 1000").selectExpr("doc_id AS item_id", "text")
    ),
}
CONFLICTING_COLUMNS = [
    *OPERATORS,
    "count",
    "data",
    "end",
    "group",
    "item",
    "seed",
    "spans",
    "start",
    "toxic",
]
CONFLICTING_COLUMNS += ["_fields", "_firsts", "_fit", "_lang", "_matches", "_place"]


@pytest.mark.parametrize("column", OPERATORS)
def test_edge_case_rows_get_results_consistent_across_duplicates(spark, column):
    corpus = [
        texts.prose(1),
        texts.prose(2),
        texts.prose(3, 60_000),
        *texts.EDGE_CASE_TEXTS,
    ]
    nullable_values = [None, "en"] * (len(corpus) // 2)
    ids = [None, 1, 1, None, *range(-5, len(corpus) - 9)]
    docs = texts.documents(
        spark, corpus, doc_id=ids, lang=nullable_values, source=nullable_values[::-1]
    )
    docs = docs.union(docs).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )
    rows = OPERATORS[column](docs).select("doc_id", column).collect()
    assert len(rows) == 2 * len(corpus)
    assert not any(value in (None, "clash") for _, value in rows)
    assert all(rows.count(row) % 2 == 0 for row in rows)


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_no_rows(spark, column):
    assert OPERATORS[column](texts.documents(spark, [])).select(column).collect() == []


@pytest.mark.parametrize(
    ("operator", "left"), [("kept_text", "kept_text"), ("removed", "kept")]
)
def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(
    spark, operator, left
):
    docs = texts.documents(spark, [texts.prose(1)] * 4, doc_id=[None, 7, 5, 5])
    result_df = OPERATORS[operator](docs).withColumn(
        "whole", F.length(left) == F.length("text")
    )
    expected = [(None, False), (5, True), (5, True), (7, False)]
    assert texts.collect_sorted_by_id(result_df, "doc_id", "whole") == expected


def test_null_id_documents_stay_distinct_on_32_bit_hash_collision(spark):
    text_col = F.regexp_replace(F.sha2(F.col("id").cast("string"), 256), "....", "$0 ")
    by_hash = (
        spark.range(300_000).select(text_col.alias("text")).groupBy(F.hash("text"))
    )
    pair = (
        by_hash.agg(F.collect_list("text").alias("texts"))
        .filter("size(texts) = 2")
        .first()
        .texts
    )
    docs = texts.documents(spark, pair, doc_id=[None, None])
    items_df = spark.createDataFrame([(1, pair[0])], "item_id long, text string")
    assert sorted(
        texts.collect_sorted_by_id(simhash.drop_near_duplicates(docs), "text")
    ) == sorted(pair)
    assert (
        texts.collect_sorted_by_id(
            decontamination.drop_contaminated(docs, items_df), "text"
        )
        == pair[1:]
    )
