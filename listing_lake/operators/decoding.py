"""Parse JSON lines into scraped records and report on lines that do not match the schema.

Every function takes a DataFrame with a ``line_text`` column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import json_values
from listing_lake.functions.columns import any_null, evaluate_once
from listing_lake.operators.conversion import drop_incomplete, label_records
from listing_lake.schema import SCRAPED_FIELDS, SCRAPED_TEXT_FIELDS


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the six fields without coercion; type mismatches become null."""
    return _with_tagged_fields(lines).withColumns(_typed_fields(json_values.as_number))


def parse_records(lines: DataFrame) -> DataFrame:
    """Keep lines that are a single JSON object and parse the six fields (null if unusable)."""
    objects = _with_tagged_fields(lines).filter("well_formed").drop("well_formed")
    records = objects.withColumns(_typed_fields(json_values.coerce_number))
    return records.withColumn("living_area", evaluate_once(F.col("living_area")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that are a single JSON object with all six fields of the expected type."""
    return drop_incomplete(parse_records(lines))


def label_lines(lines: DataFrame) -> DataFrame:
    """Decode, validate and convert every line; ``reject_reason`` is null for valid lines."""
    has_null = any_null(SCRAPED_FIELDS)
    reason = F.when(~F.col("well_formed"), "malformed_json").when(
        has_null, "missing_field"
    )
    return (
        _with_tagged_fields(lines)
        .withColumn("fault", reason)
        .withColumns(_typed_fields(json_values.coerce_number))
        # A field that was present but is null after type conversion had the wrong type.
        .withColumn("fault", F.coalesce("fault", F.when(has_null, "wrong_type")))
        .transform(label_records)
        .withColumn("reject_reason", F.coalesce("fault", "reject_reason"))
        .drop("well_formed", "fault", "raw_price")
    )


def field_errors(lines: DataFrame) -> DataFrame:
    """Return one row per well-formed line and invalid ``field``.

    ``found`` holds the actual JSON type, or ``absent`` if the key is missing.
    """
    value = F.col("value")
    position = F.col("position")
    is_invalid = F.when(
        F.col("field").isin(*SCRAPED_TEXT_FIELDS), F.isnull(json_values.as_text(value))
    ).otherwise(F.isnull(json_values.coerce_number(value)))
    actual_type = F.when(position > 0, json_values.json_type(value)).otherwise("absent")
    return (
        _parse_object_entries(lines)
        .withColumn("field", F.explode(F.lit(list(SCRAPED_FIELDS))))
        .withColumn("position", evaluate_once(F.array_position("keys", F.col("field"))))
        .withColumn("value", F.get("values", position.cast("int") - 1))
        .filter(is_invalid)
        .select(*lines.columns, "field", actual_type.alias("found"))
    )


def profile_json_schema(lines: DataFrame) -> DataFrame:
    """Return line and file counts for each observed top-level key and JSON type."""
    # Pre-aggregate by schema before exploding, since there are few distinct schemas.
    types = F.transform("values", json_values.json_type).alias("types")
    schema_counts = (
        _parse_object_entries(lines).groupBy("file_name", "keys", types).count()
    )
    json_type = F.element_at(
        "types", F.array_position("keys", F.col("json_key")).cast("int")
    )
    return (
        schema_counts.withColumn("json_key", F.explode(F.array_distinct("keys")))
        .groupBy("json_key", json_type.alias("json_type"))
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn("known_key", F.col("json_key").isin(*SCRAPED_FIELDS))
    )


def _parse(lines: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    json = F.col("json")
    return (
        lines.withColumn("json", json_values.strip_line(F.col("line_text")))
        .withColumn("parsed", evaluate_once(json_values.parse_object(json, keys)))
        .withColumn(
            "well_formed", json_values.is_valid_json_object(json, F.col("parsed"))
        )
        .drop("json")
    )


def _with_tagged_fields(lines: DataFrame) -> DataFrame:
    tagged = {
        field: json_values.get_member(F.col("parsed"), field)
        for field in SCRAPED_FIELDS
    }
    return _parse(lines, SCRAPED_FIELDS).withColumns(tagged).drop("parsed")


def _typed_fields(parse_area: Callable[[Column], Column]) -> dict[str, Column]:
    text_columns = {
        field: json_values.as_text(F.col(field)) for field in SCRAPED_TEXT_FIELDS
    }
    return {**text_columns, "living_area": parse_area(F.col("living_area"))}


def _parse_object_entries(lines: DataFrame) -> DataFrame:
    keys, values = json_values.get_all_members(F.col("parsed"))
    objects = _parse(lines, keys=None).filter("well_formed")
    return objects.select(*lines.columns, keys.alias("keys"), values.alias("values"))
