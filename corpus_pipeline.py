"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mask PII, tokenize.

Each stage takes a session, the previous stage's output, and the data directory with the auxiliary
tables. All but the last return the ``documents`` schema and drop any other columns. Null and empty
texts pass every filter, except that they are near duplicates of each other. Rows with null ids,
languages or sources get no special handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm import bpe, decontamination, pii, simhash, tables, toxicity
from listing_lake.llm.tables import DOCUMENT_COLUMNS
from listing_lake.workspace import scratch_folder, staged, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels in ``sf_dir`` and drop the documents it flags."""
    model = toxicity.fit_toxicity(docs, tables.read_training_labels(spark, sf_dir))
    scored_df = toxicity.score_toxicity(docs.select(*DOCUMENT_COLUMNS), model)
    return scored_df.filter(F.col("toxicity") < toxicity.THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any benchmark item in ``sf_dir``."""
    benchmark_df = tables.benchmark(spark, sf_dir)
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each document and recompute ``n_chars`` where the text changed."""
    pii_df = pii.detect_pii(docs.select(*DOCUMENT_COLUMNS), pii.fit_pii_models(docs))
    n_chars = F.coalesce(
        F.when(F.size("personal_data") > 0, F.length("masked_text")), "n_chars"
    )
    masked_df = pii_df.withColumns({"text": F.col("masked_text"), "n_chars": n_chars})
    return masked_df.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens."""
    vocabulary = bpe.Vocabulary.load()
    encoded_df = bpe.encode(docs.select(*DOCUMENT_COLUMNS), vocabulary)
    return encoded_df.withColumn("text", bpe.decode(F.col("token_ids"), vocabulary))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Only the final table is kept after the run, in the shared scratch directory.
    """
    docs = tables.documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "stages") as staging_dir:
        for _, stage in cleaning_stages:
            docs = staged(stage(spark, docs, sf_dir), staging_dir)
        return staged(final_stage(spark, docs, sf_dir), scratch_folder(spark, "corpus"))
