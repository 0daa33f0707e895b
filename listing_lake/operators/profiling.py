"""Data quality reports on raw records, before any cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.numbers import is_positive_finite, round_cents
from listing_lake.functions.prices import price_shape
from listing_lake.operators.conversion import label_records, rejected, with_price
from listing_lake.operators.filters import in_band
from listing_lake.operators.keys import top_per_group
from listing_lake.schema import SCRAPED_FIELDS, SCRAPED_TEXT_FIELDS, UNIT_PRICE
from listing_lake.settings import DEFAULT_FILTER, FilterSettings
from listing_lake.workspace import checkpoint


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null and distinct counts for each scraped field.

    Text fields also report their empty string count, maximum length and most frequent value.
    """
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    stack_args = [F.lit("living_area"), null_text, F.col("living_area")]
    for field in SCRAPED_TEXT_FIELDS:
        stack_args += [F.lit(field), F.col(field), null_number]
    value_counts = (
        records.select(
            F.stack(F.lit(len(SCRAPED_FIELDS)), *stack_args).alias(
                "field", "text", "number"
            )
        )
        .groupBy("field", "text", "number")
        .agg(F.count("*").alias("rows"))
    )
    # Ensure every field has an output row, even when the input is empty.
    placeholders = records.sparkSession.range(1).select(
        F.explode(F.lit(list(SCRAPED_FIELDS))), null_text, null_number, F.lit(0)
    )
    row_count = F.col("rows")
    is_null = F.isnull("text") & F.isnull("number")
    most_frequent = F.min(
        F.when(F.isnotnull("text"), F.struct(-row_count, "text", "rows"))
    )
    empty_count = F.sum(F.when(F.col("text") == "", row_count).otherwise(0))
    return (
        value_counts.union(placeholders)
        .groupBy("field")
        .agg(
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(F.col("field").isin(*SCRAPED_TEXT_FIELDS), empty_count).alias(
                "empty_count"
            ),
            F.max(F.length("text")).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            most_frequent["rows"].alias("top_count"),
        )
    )


def profile_price_formats(records: DataFrame) -> DataFrame:
    """Compute the row count, parsed count and parsed price range for each raw price format."""
    return (
        with_price(records.filter(F.isnotnull("raw_price")))
        .groupBy(price_shape(F.col("raw_price")).alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("seq").alias("first_seq"),
            F.count("price").alias("parsed_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def sample_rejects(
    records: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rejected records per reason, with each reason's total count.

    Sampling uses a hash of each record's ``seq``, so it is independent of row order and
    partitioning, and deterministic across task retries.
    """
    sample_cols = ("id", "raw_price", "living_area")
    rejects = checkpoint(
        rejected(label_records(records)).select("seq", "reject_reason", *sample_cols)
    )
    sampled = top_per_group(
        rejects, ["reject_reason"], [F.xxhash64("seq", F.lit(seed)), "seq"], sample_size
    )
    totals = rejects.groupBy("reject_reason").agg(F.count("*").alias("reason_total"))
    return sampled.join(totals, "reject_reason").select(
        "seq", "reject_reason", "reason_total", *sample_cols
    )


def find_unit_price_mismatches(
    df: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Find rows whose supplied unit price differs from price divided by area.

    ``crosses_band`` flags mismatches that change the result of the unit price filter.
    """

    def is_in_band(column: str) -> Column:
        return F.coalesce(in_band(settings, column), F.lit(False))

    return (
        df.filter(
            is_positive_finite(F.col("price"))
            & is_positive_finite(F.col("living_area"))
        )
        .select(
            "row_id",
            "id",
            F.col(UNIT_PRICE).alias("offered"),
            round_cents(F.try_divide("price", "living_area")).alias("expected"),
        )
        .filter(~F.equal_null("offered", "expected"))
        .withColumn("crosses_band", is_in_band("offered") != is_in_band("expected"))
    )
