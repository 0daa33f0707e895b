"""Helpers for small test corpora. All test text, insults and personal data are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two WORDS",
    "\x00\x00 \x1c\x85\xa0 \ufeff\u2028",
    "İstanbul ẞ ǅ ΣΑΣ 東京。大阪！ 🏡🏡 𝒜 e\u0301",
    "12345 ?!. ... $%&",
    "z" * 3000,
    "ab " * 700,
    "same line\n" * 40,
]


def prose(seed: int, words: int = 80, letters: str = "aeiouhklmnprt") -> str:
    """Generate sentences of random words, with negligible vocabulary overlap between seeds."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words)
    )
    return " ".join(word + "." * (n % 10 == 9) for n, word in enumerate(random_words))


def make_document_table(texts: list, **columns: list) -> pa.Table:
    """Build an Arrow table of documents with ids from 0; `columns` overrides the defaults."""
    defaults = {
        "doc_id": list(range(len(texts))),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(defaults | columns, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build a DataFrame of documents, repartitioned so that rows are not in id order."""
    return spark.createDataFrame(make_document_table(texts, **columns)).repartition(3)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by `doc_id`, as scalars for one column or tuples for several."""
    rows = [tuple(row) for row in df.orderBy("doc_id").select(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def read_table_columns(data_dir: str, table: str) -> dict[str, list]:
    """Read a Parquet table into a dict of columns, with rows sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pydict()
