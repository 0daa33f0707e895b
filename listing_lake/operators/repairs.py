"""Detect and repair prices, dates and property types that the conversion rules misparse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import evaluate_once
from listing_lake.functions.dates import calendar_date, likely_date, normalize_date
from listing_lake.functions.numbers import round_cents
from listing_lake.functions.prices import (
    normalize_amount,
    extract_amount_text,
    parse_digits,
    extract_price_digits,
)
from listing_lake.functions.text import normalize_name
from listing_lake.operators.changes import diff_pairs
from listing_lake.operators.conversion import convert_records
from listing_lake.operators.filters import after_cutoff, passes_filter
from listing_lake.operators.keys import prefilter_first_per_key
from listing_lake.schema import LISTING_VALUE_COLUMNS, SCRAPED_FIELDS, UNIT_PRICE
from listing_lake.settings import DEFAULT_FILTER, FilterSettings

# Record variants. _EITHER represents both raw and repaired when they convert to the same listing.
_DELIVERED, _REPAIRED, _EITHER = range(3)


def misread_prices(
    records: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Find valid records whose raw price text states a higher amount than the parsed price.

    ``would_pass`` indicates whether the record would pass the business filter at ``likely_price``.
    """
    inferred_price = F.col("likely_price")
    return (
        convert_records(records.withColumn("price_text", F.col("raw_price")))
        .withColumn(
            "likely_price", normalize_amount(extract_amount_text(F.col("price_text")))
        )
        .withColumn("likely_price", evaluate_once(parse_digits(inferred_price)))
        .filter(inferred_price > F.col("price"))
        .withColumn(UNIT_PRICE, round_cents(inferred_price / F.col("living_area")))
        .select(
            "seq",
            "id",
            "price_text",
            "price",
            inferred_price,
            passes_filter(settings).alias("would_pass"),
        )
    )


def misread_dates(
    records: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Find valid records whose stored date is invalid but can be inferred from the raw text.

    The cutoff uses string comparison, so ``31.12.2019`` passes and ``01.02.2023`` fails.
    ``crosses_cutoff`` indicates whether using ``likely_date`` would change that result.
    """
    inferred_date = F.col("likely_date")
    undated = records.filter(_is_undated())
    crosses_cutoff = after_cutoff(settings) != (
        inferred_date.cast("string") > settings.min_date
    )
    return (
        convert_records(undated.withColumn("date_text", F.col("scraping_date")))
        .withColumn("likely_date", evaluate_once(likely_date(F.col("date_text"))))
        .filter(F.isnotnull(inferred_date))
        .select(
            "seq",
            "id",
            "date_text",
            "scraping_date",
            inferred_date,
            crosses_cutoff.alias("crosses_cutoff"),
        )
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Normalize each record's price, date and type to the formats that the conversion expects.

    Apply before loading. No records are dropped, and unparseable fields are left unchanged.
    """
    amount = F.nullif("amount", F.lit(""))
    inferred_date = F.when(
        _is_undated(), likely_date(F.col("scraping_date")).cast("string")
    )
    return (
        records.withColumn(
            "amount", normalize_amount(extract_amount_text(F.col("raw_price")))
        )
        .withColumn("raw_price", evaluate_once(F.coalesce(amount, "raw_price")))
        .drop("amount")
        .withColumn(
            "scraping_date", evaluate_once(F.coalesce(inferred_date, "scraping_date"))
        )
        .withColumn("property_type", normalize_name(F.col("property_type")))
    )


def diff_repairs(
    records: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Diff a refresh's output before and after ``repair_records``, in ``diff_listings`` format.

    Each record is read once, and one aggregation picks the first row per id for both variants. It
    needs a sort, so it runs after the shuffle, whose partitions hold far fewer rows than a
    compressed input split.
    """
    listing = F.when(passes_filter(settings), F.struct(*LISTING_VALUE_COLUMNS)).alias(
        "listing"
    )
    converted = convert_records(_explode_record_variants(records)).select(
        "id", "form", "seq", listing
    )
    candidates = prefilter_first_per_key(converted, ["id", "form"], "seq").repartition(
        "id"
    )
    first_listing_aggs = (
        F.min_by(
            "listing", F.when(F.col("form").isin(variant, _EITHER), F.col("seq"))
        ).alias(side)
        for variant, side in ((_DELIVERED, "old"), (_REPAIRED, "new"))
    )
    return diff_pairs(candidates.groupBy("id").agg(*first_listing_aggs))


def _explode_record_variants(records: DataFrame) -> DataFrame:
    """Explode records into raw and repaired variants tagged by ``form``, or one if equivalent."""

    def tag_variant(variant: int, record: Column) -> Column:
        return F.struct(F.lit(variant).alias("form"), record.alias("record"))

    def build_comparison_key(record: Column) -> Column:
        other_fields = (
            record[name].alias(name) for name in SCRAPED_FIELDS if name != "raw_price"
        )
        return F.struct(
            extract_price_digits(record["raw_price"]).alias("digits"), *other_fields
        )

    raw_record = F.col("delivered")
    record = F.struct(*records.columns)
    single_variant = F.array(tag_variant(_EITHER, record))
    both_variants = F.array(
        tag_variant(_DELIVERED, raw_record), tag_variant(_REPAIRED, record)
    )
    return (
        repair_records(records.withColumn("delivered", record))
        .select(
            F.inline(
                F.when(
                    build_comparison_key(raw_record) == build_comparison_key(record),
                    single_variant,
                ).otherwise(both_variants)
            )
        )
        .select("form", "record.*")
    )


def _is_undated() -> Column:
    return F.isnull(calendar_date(normalize_date(F.col("scraping_date"))))
