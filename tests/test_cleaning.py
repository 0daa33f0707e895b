"""Tests for record conversion, deduplication by id and the business filter."""

import pytest

from listing_lake.operators import conversion
from listing_lake.operators.filters import apply_business_filter
from listing_lake.schema import LISTING_COLUMNS, UNIT_PRICE
from listing_lake.settings import FilterSettings
from listing_lake.sources import dataset
from tests.builders import LISTING, listings, scrapes, values
from tests.comparison import assert_same_rows


def test_converts_scrape_to_listing(spark):
    converted_df = conversion.convert_records(
        scrapes(spark, {"scraping_date": "20210217"})
    )
    assert converted_df.select(*LISTING_COLUMNS).first().asDict() == LISTING


def test_labelling_and_conversion_agree_on_valid_records(spark, data_dirs):
    raw_df = dataset.raw_listings(spark, data_dirs["odd"])
    converted_df = conversion.convert_records(raw_df)
    valid_df = conversion.filter_valid(conversion.label_records(raw_df)).select(
        *converted_df.columns
    )
    assert_same_rows(valid_df.collect(), converted_df.collect())


def test_deduplication_keeps_first_valid_scrape(spark):
    raw_df = scrapes(
        spark, {"raw_price": "none"}, {"raw_price": "200"}, {"raw_price": "300"}
    )
    assert values(conversion.get_first_valid_scrapes(raw_df), "price") == [200]


def test_drops_listing_when_first_scrape_fails_business_filter(spark):
    raw_df = scrapes(spark, {"property_type": "studio"}, {"property_type": "house"})
    assert apply_business_filter(conversion.get_first_valid_scrapes(raw_df)).isEmpty()


def test_price_range_filter_uses_rounded_unit_price(spark):
    raw_df = scrapes(spark, {"raw_price": "499 996", "living_area": 1000.0})
    assert values(
        apply_business_filter(conversion.convert_records(raw_df)), UNIT_PRICE
    ) == [500]


@pytest.mark.parametrize(
    ("column", "kept", "removed"),
    [
        (UNIT_PRICE, [500.0, 15000.0], [499.99, 15000.01]),
        ("property_type", ["apartment", "house"], ["House", "house ", "studio", ""]),
        ("scraping_date", ["2020-03-06", "2021-13-45", "unknown"], ["2020-03-05", ""]),
    ],
)
def test_default_filter_boundary_values(spark, column, kept, removed):
    listings_df = listings(spark, *({column: value} for value in kept + removed))
    assert values(apply_business_filter(listings_df), column) == kept


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (FilterSettings(valid_property_types=["maison d'hôte"]), ["maison d'hôte"]),
        (FilterSettings(valid_property_types=[]), []),
        (FilterSettings(min_price_per_sqm=15000, max_price_per_sqm=500), []),
    ],
)
def test_filter_settings_edge_cases(spark, settings, kept):
    listings_df = listings(spark, {}, {"property_type": "maison d'hôte"})
    assert values(apply_business_filter(listings_df, settings), "property_type") == kept
