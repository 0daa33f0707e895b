"""``query(spark, data_dir)`` entry points that run each text operator on a directory's full tables.

Each query returns a report with one row per document, reducing large outputs to counts and digests.
"""

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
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
    tables,
    toxicity,
    warc,
)
from listing_lake.llm.arrays import to_binary_array, lengths_to_offsets
from listing_lake.workspace import checkpoint, temporary_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    docs = tables.documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, tables.read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        tables.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document's text."""
    return sentence_spans.remove_repeated_spans(
        tables.documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_sentences",
        "n_removed",
        "removed_chars",
        F.col("kept_text").alias("text"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.encode(tables.documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2(_pack_little_endian(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = tables.documents(spark, data_dir)
    model = language_id.fit_languages(docs.filter(~tables.held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        tables.held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by 100-byte substrings that start earlier in the corpus."""
    return suffix_dedup.remove_repeated_bytes(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether they meet its language and source thresholds."""
    return quality.apply_quality_rules(tables.documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(tables.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read back and list the records."""
    captures = warc.captures(tables.pages(spark, data_dir), datetime.now(timezone.utc))
    with temporary_folder(spark, "archives") as temp_dir:
        warc.write_archives(warc.deduplicate_captures(captures), f"{temp_dir}/warc")
        headers = checkpoint(
            warc.read_archives(spark, f"{temp_dir}/warc", with_payloads=False)
        )
    digest = F.substring_index("digest", ":", -1).alias("payload_digest")
    return warc.resolve_revisits(headers).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of ``certain`` PII spans by kind, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = tables.documents(spark, data_dir)
    certain_spans = F.filter("personal_data", lambda span: span.certain)
    return pii.detect_pii(docs, pii.fit_pii_models(docs)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum token overlap."""
    docs = tables.documents(spark, data_dir)
    items = tables.benchmark(spark, data_dir)
    return decontamination.find_overlaps(docs, items).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("overlaps.matched"))
        .cast("long")
        .alias("matched_tokens"),
    )


def _pack_little_endian(values: Column) -> Column:
    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        data = lists.flatten().to_numpy().astype("<u4")
        return to_binary_array(
            data, lengths_to_offsets(lists.value_lengths().to_numpy()) * data.itemsize
        )

    return pack(values)
