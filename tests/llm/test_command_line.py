"""Test the command-line interface for the text queries."""

from listing_lake.llm.__main__ import main
from tests.llm import texts


def test_query_writes_one_row_per_document(spark, data_dirs, tmp_path):
    main(["repeated_sentences", data_dirs["small"], str(tmp_path / "out")])
    written_ids = texts.collect_sorted_by_id(
        spark.read.parquet(str(tmp_path / "out")), "doc_id"
    )
    assert (
        written_ids
        == texts.read_table_columns(data_dirs["small"], "documents")["doc_id"]
    )
