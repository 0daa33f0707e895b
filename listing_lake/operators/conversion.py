"""Convert scraped records to listings: parse the price, derive the unit price, drop invalid rows.

``convert_records`` keeps the valid records and allows its cheap predicates to be pushed down.
``label_records`` applies the same rules but keeps every record and adds a reject reason.
Both pass other columns, such as a record's position in the feed, through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import all_of, any_null, evaluate_once
from listing_lake.functions.dates import calendar_date, normalize_date
from listing_lake.functions.numbers import is_positive, round_cents
from listing_lake.functions.prices import (
    parse_digits,
    extract_price_digits,
    price_error_reason,
)
from listing_lake.operators.constraints import require_columns
from listing_lake.operators.keys import first_per_id
from listing_lake.schema import (
    LISTING_COLUMNS,
    LISTING_VALUE_COLUMNS,
    MEASURE_COLUMNS,
    SCRAPED_FIELDS,
    UNIT_PRICE,
)


def with_price(records: DataFrame) -> DataFrame:
    """Add ``price``, parsed from ``raw_price``; null if no usable price can be parsed."""
    return records.withColumn(
        "price", extract_price_digits(F.col("raw_price"))
    ).withColumn("price", evaluate_once(parse_digits(F.col("price"))))


def with_listing_columns(records: DataFrame) -> DataFrame:
    """Add the price and price per square metre and normalise the date, without dropping rows."""
    return with_price(records).withColumns(
        {
            UNIT_PRICE: round_cents(F.try_divide("price", "living_area")),
            "scraping_date": normalize_date(F.col("scraping_date")),
        }
    )


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Drop records with a null in any of the six scraped fields. Empty strings are allowed."""
    return records.filter(~any_null(SCRAPED_FIELDS))


def drop_bad_area(records: DataFrame) -> DataFrame:
    """Keep records with a positive living area, which is needed to compute the unit price."""
    return records.filter(is_positive(F.col("living_area")))


def drop_unpriced(records: DataFrame) -> DataFrame:
    """Drop records whose price could not be parsed."""
    return records.filter(F.isnotnull("price"))


def keep_positive(listings: DataFrame) -> DataFrame:
    """Keep listings whose price, area and rounded unit price are all positive."""
    return listings.filter(_measures_positive())


def is_loadable() -> Column:
    """Return a predicate for converted rows that can be loaded: no nulls and positive measures."""
    return ~any_null(LISTING_COLUMNS) & _measures_positive()


def filter_loadable(df: DataFrame) -> DataFrame:
    """Keep loadable rows; raise if any of the seven listing columns is missing."""
    return require_columns(df).filter(is_loadable())


def convert_records(records: DataFrame) -> DataFrame:
    """Convert each valid record to a listing, without deduplicating by id."""
    return (
        records.transform(drop_incomplete)
        .transform(drop_bad_area)
        .transform(with_listing_columns)
        .transform(drop_unpriced)
        .transform(keep_positive)
        .drop("raw_price")
    )


def get_first_valid_scrapes(records: DataFrame) -> DataFrame:
    """Return the seven listing columns of the valid record with the lowest ``seq`` per id."""
    return first_per_id(convert_records(records), "seq", LISTING_VALUE_COLUMNS)


def label_records(records: DataFrame) -> DataFrame:
    """Convert all records on a best-effort basis and add ``reject_reason`` (null if valid)."""
    price = F.col("price")
    reason = F.coalesce(
        F.when(any_null(SCRAPED_FIELDS), "missing_field"),
        price_error_reason(F.col("raw_price"), price),
        F.when(F.col("living_area") <= 0, "non_positive_area"),
        F.when(
            ~(is_positive(price) & is_positive(F.col(UNIT_PRICE))), "non_positive_value"
        ),
    )
    return with_listing_columns(records).withColumn("reject_reason", reason)


def filter_valid(labelled: DataFrame) -> DataFrame:
    """Return the labelled rows that passed validation."""
    return labelled.filter(F.isnull("reject_reason"))


def rejected(labelled: DataFrame) -> DataFrame:
    """Return the labelled rows that failed validation."""
    return labelled.filter(F.isnotnull("reject_reason"))


def with_day(listings: DataFrame) -> DataFrame:
    """Add ``day``, parsed from ``scraping_date``; null if it is not a valid calendar date."""
    return listings.withColumn(
        "day", evaluate_once(calendar_date(F.col("scraping_date")))
    )


def filter_valid_dates(listings: DataFrame) -> DataFrame:
    """Keep listings with a valid scraping date, and add the parsed date as ``day``."""
    return with_day(listings).filter(F.isnotnull("day"))


def get_dated_scrapes(records: DataFrame) -> DataFrame:
    """Return valid records whose ``day`` is a calendar date on or before their ``feed_date``."""
    return with_day(convert_records(records)).filter(F.col("day") <= F.col("feed_date"))


def _measures_positive() -> Column:
    return all_of(is_positive(F.col(measure)) for measure in MEASURE_COLUMNS)
