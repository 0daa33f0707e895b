"""Impute missing fields in a scrape from other scrapes of the same listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import any_null
from listing_lake.functions.numbers import is_positive_finite
from listing_lake.operators.conversion import label_records
from listing_lake.operators.sequences import with_nearest
from listing_lake.schema import SCRAPED_FIELDS

# Attributes of the property itself. Price and date are specific to a scrape and never imputed.
STABLE_FIELDS = ("living_area", "property_type", "municipality")


def fill_missing_fields(records: DataFrame) -> DataFrame:
    """Return records that have an id but are missing a stable field, imputed where possible.

    An area counts as missing unless it is finite and positive. Values are forward-filled within
    each id, from valid and invalid records alike, with a backward fill as the fallback.
    ``fields_filled`` counts the imputed fields; ``recovered`` flags records that are now valid.
    """
    area = F.col("living_area")
    keyed_df = records.filter(F.isnotnull("id")).select("seq", *SCRAPED_FIELDS)
    keyed_df = keyed_df.withColumn(
        "living_area", F.when(is_positive_finite(area), area)
    )
    # Complete records only supply fill values, so null their other strings to shrink the shuffle.
    is_incomplete = any_null(STABLE_FIELDS)
    masked = {
        name: F.when(is_incomplete, F.col(name))
        for name in ("raw_price", "scraping_date")
    }
    nearest = {name: F.col(f"nearest_{name}") for name in STABLE_FIELDS}
    fill_count = sum(
        (F.isnull(name) & F.isnotnull(nearest[name])).cast("int") for name in nearest
    )
    return (
        with_nearest(keyed_df.withColumns(masked), STABLE_FIELDS)
        .filter(is_incomplete)
        .withColumns(
            {
                "fields_filled": fill_count,
                "date_text": F.col("scraping_date"),
                **nearest,
            }
        )
        .transform(label_records)
        .withColumns(
            {
                "scraping_date": F.col("date_text"),
                "recovered": F.isnull("reject_reason"),
            }
        )
        .select("seq", *SCRAPED_FIELDS, "fields_filled", "recovered")
    )
