"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listing_lake.llm import bpe, queries
from tests.llm import brute_force, texts

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "aaa",
    "0",
    "==",
]
FRAGMENTS += ["'", "'r", "e", "'ll", "d", "endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE)
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_encode_matches_library_for_arbitrary_text(vocabulary, library, batch):
    expected = [library.encode(text, add_special_tokens=False).ids for text in batch]
    assert bpe._encode_texts(pa.array(batch), vocabulary).to_pylist() == expected


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "=-", "01", "abcdefghijklmnopqrstuvwxyz", "東京"]
)
@pytest.mark.parametrize("longest_run", [1, 300])
def test_encode_matches_library_for_long_words(
    vocabulary, library, alphabet, longest_run
):
    rng = random.Random(1)
    letters = rng.choices(alphabet, k=60_000 // longest_run)
    word = "".join(letter * rng.randint(1, longest_run) for letter in letters)
    assert bpe._encode_texts(pa.array([word]), vocabulary).to_pylist() == [
        library.encode(word).ids
    ]


def test_pretokenization_matches_library_across_unicode_ranges(vocabulary, library):
    characters = map(
        chr, [*range(0x3500), *range(0xA000, 0xAC00), *range(0xF900, 0x20000)]
    )
    batch = [f"a{char}1 {char}. {char}'s  {char}" for char in characters]
    expected = [encoded.ids for encoded in library.encode_batch(batch)]
    assert bpe._encode_texts(pa.array(batch), vocabulary).to_pylist() == expected


def test_round_trip_preserves_edge_case_texts(spark, vocabulary, library):
    encoded_df = bpe.encode(texts.documents(spark, texts.EDGE_CASE_TEXTS), vocabulary)
    decoded_df = encoded_df.withColumn(
        "decoded", bpe.decode(F.col("token_ids"), vocabulary)
    )
    expected = [
        (library.encode(text or "").ids, text or "") for text in texts.EDGE_CASE_TEXTS
    ]
    assert texts.collect_sorted_by_id(decoded_df, "token_ids", "decoded") == expected


def test_decode_matches_library_for_edge_case_ids(spark, vocabulary, library):
    rng = random.Random(2)
    cases = [
        [],
        [50256, 99_999, 64],
        *([rng.randrange(256) for _ in range(9)] for _ in range(200)),
    ]
    rows = enumerate([*cases, None, [None, -5]])
    ids_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded_df = ids_df.withColumn("text", bpe.decode(F.col("ids"), vocabulary))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in cases]
    assert texts.collect_sorted_by_id(decoded_df, "text") == [*expected, "", ""]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_digests_match_library(spark, data_dirs, library):
    result_df = queries.bpe_round_trip(spark, data_dirs["small"])
    corpus = texts.read_table_columns(data_dirs["small"], "documents")["text"]
    expected = [brute_force.token_digests(library, text) for text in corpus]
    assert (
        texts.collect_sorted_by_id(
            result_df, "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )
