"""Report tests on small inputs, with hand-computed results on both sides of each boundary."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from listing_lake.operators import deliveries, repairs
from listing_lake.operators.conversion import with_price
from listing_lake.queries import all_queries
from listing_lake.schema import UNIT_PRICE
from tests import odd_data
from tests.builders import LISTING, SCRAPE, scrapes, values
from tests.comparison import assert_same_rows

QUERIES = all_queries()


def day(number: int) -> date:
    return date(2021, 1, 1) + timedelta(number)


def on(number: int, **fields) -> dict:
    return {"scraping_date": str(day(number)), **fields}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given rows, with defaults filled in, and runs a query."""

    def run_query(name, raw=(), stored=(), lines=()):
        scrape_defaults = {**SCRAPE, "feed_date": date(2024, 12, 31)}
        tables = {
            "raw_listings": [
                {**scrape_defaults, "seq": n, **row} for n, row in enumerate(raw)
            ],
            "stored_listings": [
                {**LISTING, "id": f"n{n}", **row} for n, row in enumerate(stored)
            ],
            "feed_lines": [
                {"line_id": n, "file_name": file_name, "line_text": text}
                for n, (file_name, text) in enumerate(lines)
            ],
        }
        odd_data.write_tables(tmp_path, tables)
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_time_on_market_splits_periods_on_gaps_over_60_days(report):
    periods_df = report("time_on_market", [on(0), on(60, raw_price="450 000"), on(121)])
    assert values(
        periods_df, "first_seen", "days_on_market", "scrapes", "last_price"
    ) == [
        (day(0), 60, 2, 450_000),
        (day(121), 0, 1, 500_000),
    ]


def test_inventory_covers_every_day_and_delists_only_after_60_days(report):
    raw_rows = [
        on(0, id="gone"),
        on(2, id="gone"),
        on(3, id="open"),
        on(63, id="last day"),
    ]
    inventory = values(
        report("listings_on_offer", raw_rows),
        "day",
        "arrivals",
        "departures",
        "on_offer",
    )
    first_days = [
        (day(0), 1, 0, 1),
        (day(1), 0, 0, 1),
        (day(2), 0, 1, 1),
        (day(3), 1, 0, 1),
    ]
    assert inventory == [
        *first_days,
        *((day(n), 0, 0, 1) for n in range(4, 63)),
        (day(63), 1, 0, 2),
    ]


def test_survival_curve_treats_open_periods_as_censored(report):
    periods = {"a": (0, 10), "b": (9, 39), "open": (20, 40), "long": (50, 100)}
    raw_rows = [
        on(offset, id=key) for key, bounds in periods.items() for offset in bounds
    ]
    survival_df = report("listing_survival", raw_rows)
    assert values(survival_df, "days_on_market", "ended", "at_risk", "surviving") == [
        (10, 1, 4, 0.75),
        (20, 0, 3, 0.75),
        (30, 1, 2, 0.375),
        (50, 0, 1, 0.375),
    ]


@pytest.mark.parametrize(
    ("volumes", "unusual"),
    [
        ([245_000, 255_000] * 15 + [0, 250_000, 500_000], [30, 32]),
        ([1000, 1300], []),
        ([1000, 1301], [1]),
        ([100, 60], []),
        ([100, 59], [1]),
    ],
)
def test_volume_anomaly_must_exceed_noise_and_relative_thresholds(
    spark, volumes, unusual
):
    volumes_df = spark.createDataFrame(
        list(enumerate(volumes)), "number int, volume int"
    )
    records_df = volumes_df.select(
        F.date_add(F.lit(day(0)), "number").alias("feed_date"),
        F.explode(F.array_repeat(F.lit(0), "volume")),
    )
    result_df = deliveries.compute_delivery_volumes(records_df)
    assert values(result_df, "day", "row_count", "unusual") == [
        (day(n), volume, n in unusual) for n, volume in enumerate(volumes)
    ]


def test_unit_price_drift_detects_currency_change_at_any_price_level(report):
    prices_by_month = {
        1: (40_000, 40_000),
        2: (4e6, 4e6),
        3: (4e6, 900),
        4: (9, 9),
        5: (9, 9),
        7: (9, 9),
    }
    raw_rows = [
        {"feed_date": date(2022, month, 1), "raw_price": f"{unit_price * 100:.0f}"}
        for month, unit_prices in prices_by_month.items()
        for unit_price in unit_prices
    ]
    shifts = values(report("unit_price_drift", raw_rows), "feed_month", "shift")
    assert [shift for _, shift in shifts] == [None, 1, 0.5, 1, 0, None]


def test_price_changes_beyond_factor_of_two_are_jumps_not_revisions(report):
    prices = ["1000", "500", "500", "1000", "499", "999", "899"]
    revisions_df = report(
        "price_revisions", [on(n, raw_price=price) for n, price in enumerate(prices)]
    )
    assert_same_rows(
        revisions_df.collect(), [("2021-01", 2, 1, 2, (0.5 + 100 / 999) / 2, 1.0)]
    )


def test_redelivered_lines_require_exact_match_in_earlier_file(report):
    lines = [
        ("2", "x"),
        ("2", "x"),
        ("2", "x "),
        ("2", "z"),
        ("1", "x"),
        ("1", "x"),
        ("1", "y"),
    ]
    result_df = report("redelivered_lines", lines=lines)
    assert_same_rows(result_df.collect(), [("1", 3, 0, 0.0), ("2", 4, 2, 0.5)])


def test_repair_parses_amount_next_to_currency_and_preserves_correct_prices(spark):
    expected_prices = {
        "500 000€/mo.": 500_000,
        "500000€/mo.": 500_000,
        "1250 000€": 1_250_000,
        "1  445  000€": 1_445_000,
        "950€/mo., built 1998": 950,
        "850€ 8001 Zurich": 850,
        "625 000 - 665 000€": 625_000,
        "415 000.50€": 415_000,
        "1.25 Mio. €": 1_250_000,
        "0.82 Mio. €": 820_000,
        "CHF 2 million": 2_000_000,
        "3 rooms, 893 000€": 893_000,
        "4 rooms, EUR 1 025 000": 1_025_000,
        "1.420.000,00 €": 1_420_000,
        "1,855,000": 1_855_000,
        "2 floors, 645'000.-": 645_000,
        "380\xa0000€": 380_000,
        "٢٨٢ ٠٠٠€": 282_000,
        "on request": None,
    }
    records_df = scrapes(
        spark, *({"id": text, "raw_price": text} for text in expected_prices)
    )
    assert (
        dict(values(with_price(repairs.repair_records(records_df)), "id", "price"))
        == expected_prices
    )


def test_misread_prices_reports_only_prices_parsed_too_low(report):
    valid_prices = ["950€/mo., built 1998", "850€ 8001 Zurich", "1250 000€"]
    raw_prices = [*valid_prices, "1.25 Mio. €", "1,500,000€", "1,500,001€"]
    result_df = report("misread_prices", [{"raw_price": text} for text in raw_prices])
    assert values(result_df, "price", "likely_price", "would_pass") == [
        (1, 1_250_000, True),
        (1, 1_500_000, True),
        (1, 1_500_001, False),
    ]


def test_misread_dates_parses_other_formats_and_flags_cutoff_crossings(report):
    raw_dates = [
        "05.03.2020",
        "06.03.2020",
        "31.12.2019",
        "31.12.2021",
        "30.02.2021",
        "20210217",
        "x",
    ]
    result_df = report("misread_dates", [{"scraping_date": text} for text in raw_dates])
    assert values(result_df, "likely_date", "crosses_cutoff") == [
        (date(2019, 12, 31), True),
        (date(2020, 3, 5), False),
        (date(2020, 3, 6), True),
        (date(2021, 12, 31), False),
    ]


def test_repair_diff_reports_added_removed_and_changed_listings(report):
    raw_rows = [
        {"id": "same"},
        {"id": "added", "raw_price": "635,000€"},
        {"id": "removed", "scraping_date": "31.12.2019"},
        {"id": "changed", "raw_price": "400\xa0000€"},
        {"id": "changed"},
        {"id": "never", "property_type": "loft"},
        {"id": "never"},
    ]
    assert values(
        report("repair_diff", raw_rows), "id", "change", "old_price", "new_price"
    ) == [
        ("added", "added", None, 635_000),
        ("changed", "changed", 500_000, 400_000),
        ("removed", "removed", 500_000, None),
    ]


def test_record_counts_reports_rows_remaining_after_each_stage(report):
    raw_rows = [
        {},
        {},
        {"id": "b", "property_type": "loft"},
        {"id": "c", "raw_price": "ask"},
    ]
    assert_same_rows(report("record_counts", raw_rows).collect(), [(4, 3, 2, 1)])


def test_municipality_stats_merge_spellings_within_edit_distance_one(report):
    raw_rows = [
        {"municipality": name} for name in ("Bern", "Bern", " BERN", "Berne", "Born!")
    ]
    unit_prices = {"Bern": 1000.0, " BERN": 2000.0, "Berne": 6000.0, "Born!": 700.0}
    stored_rows = [
        {"municipality": name, UNIT_PRICE: price} for name, price in unit_prices.items()
    ]
    result_df = report("stats_by_canonical_municipality", raw_rows, stored_rows)
    assert values(result_df, "municipality", "count", "avg_price_per_sqm") == [
        ("Bern", 3, 3000),
        ("Born!", 1, 700),
    ]


def test_rolling_unit_price_uses_90_day_window(report):
    stored_rows = [
        on(n, **{UNIT_PRICE: price}) for n, price in ((0, 1000), (89, 2000), (90, 6000))
    ]
    result_df = report("rolling_unit_price", stored=stored_rows)
    assert values(result_df, "as_of", "listings", "avg_price_per_sqm") == [
        (day(0), 1, 1000),
        (day(89), 2, 1500),
        (day(90), 2, 4000),
    ]


def test_price_trend_compares_exact_prior_month_and_year(report):
    price_by_month = {
        "2021-01": 1000.0,
        "2021-03": 1500.0,
        "2021-12": 2000.0,
        "2022-01": 3000.0,
    }
    price_by_month["2022-02"] = 1500.0
    stored_rows = [
        {"scraping_date": f"{month}-15", UNIT_PRICE: price}
        for month, price in price_by_month.items()
    ]
    result_df = report("monthly_price_trend", stored=stored_rows)
    assert values(result_df, "month", "month_ratio", "year_ratio") == [
        ("2021-01", None, None),
        ("2021-03", None, None),
        ("2021-12", None, None),
        ("2022-01", 1.5, 3),
        ("2022-02", 0.5, None),
    ]


def test_outliers_use_iqr_fences_and_require_at_least_eight_listings(report):
    # With Q1 = 4000 and Q3 = 5000, the 1.5 * IQR fences are 2500 and 6500.
    markets = {
        "eight": [2499, 4000, 4000, 4000, 5000, 5000, 6500, 6501],
        "seven": [1, 4000, 4000, 5000, 5000, 5000, 99_000],
    }
    stored_rows = [
        {"municipality": name, UNIT_PRICE: price}
        for name in markets
        for price in markets[name]
    ]
    result_df = report("local_price_outliers", stored=stored_rows)
    assert values(result_df, "municipality", UNIT_PRICE, "side") == [
        ("eight", 2499, "low"),
        ("eight", 6501, "high"),
    ]


def test_quartiles_are_interpolated_from_filtered_listings(report):
    markets = {"one": [499, 700], "four": [1000, 2000, 4000, 8000, 15_001]}
    stored_rows = [
        {"municipality": name, UNIT_PRICE: price}
        for name in markets
        for price in markets[name]
    ]
    result_df = report("unit_price_quartiles", stored=stored_rows)
    assert values(result_df, "listings", "q1", "median", "q3") == [
        (1, 700, 700, 700),
        (4, 1750, 3000, 5000),
    ]


def test_delivery_lag_class_changes_at_0_2_and_15_days(report):
    raw_rows = [on(20 - lag, feed_date=day(20)) for lag in (-1, 0, 1, 2, 14, 15)]
    result_df = report(
        "delivery_lag", [*raw_rows, {"scraping_date": "soon", "feed_date": day(20)}]
    )
    assert values(result_df, "lag_class", "row_count", "max_lag_days") == [
        ("delayed", 2, 14),
        ("future", 1, -1),
        ("late", 1, 15),
        ("prompt", 2, 1),
        ("undated", 1, None),
    ]


def test_missing_values_are_forward_filled_then_backward_filled(report):
    raw_rows = [
        {"living_area": 0.0, "municipality": None},
        {"living_area": 80.0, "municipality": "", "raw_price": None},
        {"living_area": float("inf"), "raw_price": "ask", "scraping_date": "20210217"},
        {"living_area": 90.0},
        {"id": "alone", "living_area": -1.0},
        {"id": None, "living_area": None},
    ]
    result_df = report("complete_partial_scrapes", raw_rows)
    columns = (
        "seq",
        "living_area",
        "municipality",
        "scraping_date",
        "fields_filled",
        "recovered",
    )
    assert values(result_df, *columns) == [
        (0, 80, "", "2021-02-17", 2, True),
        (2, 80, "Bern", "20210217", 1, False),
        (4, None, "Bern", "2021-02-17", 0, False),
    ]
