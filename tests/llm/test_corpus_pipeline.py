"""Test the pipeline end to end on a synthetic dataset that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from listing_lake.llm import tables
from tests.llm import texts

BENCHMARK_ITEM = texts.prose(100, 20)


def write_documents(data_dir, docs):
    pq.write_table(docs, data_dir / "documents.parquet")
    items = pa.table({"item_id": [1, 2], "text": [BENCHMARK_ITEM, None]})
    pq.write_table(items, data_dir / "benchmark.parquet")
    pq.write_table(
        pa.table({"doc_id": [0, 1], "toxic": [0, None]}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = texts.prose(1)
    long_text = texts.prose(2, 60_000)
    # The insults and the email address are synthetic test data.
    rows = [
        (0, clean_text),
        (0, clean_text),
        (1, "You idiot, you moron!"),
        (2, clean_text.upper()),
        (3, f"{texts.prose(3)} {BENCHMARK_ITEM}"),
        (4, "Write to ann@mail.example today"),
        (5, None),
        (6, ""),
        (None, long_text),
    ]
    ids, corpus = map(list, zip(*rows, strict=True))
    docs = texts.make_document_table(
        corpus, doc_id=ids, lang=[None] * 9, source=[None] * 9
    )
    for column in ("toxicity", "overlaps", "masked_text", "token_ids"):
        docs = docs.append_column(column, pa.array(["clash"] * 9))
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, docs))
    assert result_df.columns == [*tables.DOCUMENT_COLUMNS, "token_ids", "n_tokens"]
    assert texts.collect_sorted_by_id(result_df, "doc_id", "text", "n_chars") == [
        (None, long_text, len(long_text)),
        (0, clean_text, len(clean_text)),
        (4, "Write to [EMAIL] today", 22),
        (5, "", None),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_documents(tmp_path, texts.make_document_table([]))
        ).count()
        == 0
    )


@pytest.mark.parametrize("name", ["benchmark_decontamination", "pii"])
def test_stage_plan_has_no_python_udf_or_shuffle(spark, data_dirs, capsys, name):
    docs = tables.documents(spark, data_dirs["small"])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dirs["small"])
    result_df.explain()
    plan = capsys.readouterr().out
    assert result_df.dtypes == docs.dtypes
    assert "Python" not in plan and "hashpartitioning" not in plan
