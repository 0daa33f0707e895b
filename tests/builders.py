"""Test data builders with valid, overridable defaults for each row type."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from listing_lake.schema import LISTING_SCHEMA, RAW_SCHEMA
from tests.odd_data import STAGED_SCHEMA, make_arrow_table

_COMMON_FIELDS = {
    "id": "a",
    "living_area": 100.0,
    "property_type": "apartment",
    "municipality": "Bern",
    "scraping_date": "2021-02-17",
}
SCRAPE = {**_COMMON_FIELDS, "raw_price": "500 000€/mo."}
LISTING = {**_COMMON_FIELDS, "price": 500_000.0, "price_per_square_meter": 5000.0}


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from the given rows. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_single_column_df(
    spark: SparkSession, data_type: str, values: list
) -> DataFrame:
    """Build a DataFrame with a single ``value`` column."""
    return make_df(spark, f"value {data_type}", [{"value": value} for value in values])


def scrapes(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build raw records, with sequential ``seq`` values unless overridden."""
    defaults = {**SCRAPE, "feed_date": date(2024, 12, 31)}
    rows = [
        {"seq": seq, **defaults, **override} for seq, override in enumerate(overrides)
    ]
    return make_df(spark, RAW_SCHEMA, rows)


def listings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build stored listings, with unique ``id`` values unless overridden."""
    rows = [
        {**LISTING, "id": f"n{n:04d}", **override}
        for n, override in enumerate(overrides)
    ]
    return make_df(spark, LISTING_SCHEMA, rows)


def offers(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build staged rows, with sequential ``row_id`` values unless overridden."""
    defaults = {**LISTING, "load_date": date(2024, 7, 31)}
    rows = [
        {"row_id": row_id, **defaults, **override}
        for row_id, override in enumerate(overrides)
    ]
    return make_df(spark, STAGED_SCHEMA, rows)


def make_feed_line(**overrides: object) -> str:
    """Build a JSON feed line."""
    return json.dumps({**SCRAPE, **overrides})


def write_feed(feed_dir: Path, files: dict[str, list[str]]) -> str:
    """Write uncompressed JSON Lines files and return the directory path."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (feed_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(feed_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several columns as sorted tuples."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows if len(columns) > 1 else (value for (value,) in rows))
