"""Tests comparing column expressions with the equivalent Python results."""

import math
import random
import unicodedata
from datetime import date
from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_lake.functions import dates, numbers, prices, text
from tests.builders import make_single_column_df
from tests.odd_data import PLACES


def apply(spark, column_fn, dtype, inputs):
    rows = (
        make_single_column_df(spark, dtype, list(inputs))
        .select(column_fn(F.col("value")))
        .collect()
    )
    return [result for (result,) in rows]


def assert_maps(spark, column_fn, expected):
    assert (
        dict(zip(expected, apply(spark, column_fn, "string", expected), strict=True))
        == expected
    )


def test_rounding_matches_python_at_half_cent_boundaries(spark):
    rng = random.Random(3)
    midpoints = [
        (rng.randrange(10 ** rng.randint(1, 17)) + 0.5) / 100 for _ in range(10_000)
    ]
    inputs = [
        sign * value
        for midpoint in (0.005, 535 / 200, 533 / 200, 100001 / 8, *midpoints)
        for value in (
            math.nextafter(midpoint, 0),
            midpoint,
            math.nextafter(midpoint, math.inf),
        )
        for sign in (1, -1)
    ]
    assert apply(spark, numbers.round_cents, "double", inputs) == [
        round(x, 2) for x in inputs
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=100))
def test_rounding_matches_python_for_arbitrary_doubles(spark, inputs):
    assert apply(spark, numbers.round_cents, "double", inputs) == [
        round(x, 2) for x in inputs
    ]


def test_nan_is_not_positive_and_infinity_is_not_finite(spark):
    inputs = [1e-300, math.inf, math.nan, 0.0, -1.0]
    assert apply(spark, numbers.is_positive, "double", inputs) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        apply(spark, numbers.is_positive_finite, "double", inputs)
        == [True] + [False] * 4
    )


def test_parses_price_from_first_digit_sequence(spark):
    assert_maps(
        spark,
        lambda value: prices.parse_digits(prices.extract_price_digits(value)),
        {
            "500 000€/mo.": 500_000,
            "500000€/mo.": 500_000,
            "CHF 1  573 000\xa0€": 1_573_000,
            "1,250,000": 1,
            "3 rooms 500 000": 3,
            "-900": 900,
            "1 200.75": 1200,
            "0€": 0,
            "٧٩٥ ٠٠٠€": 795_000,
            "\U0001d7d7８0": 980,
            "x" * 50_000 + "12": 12,
            "9" * 400: math.inf,
            "450\t000": None,
            "450\xa0000": None,
            "€/m²": None,
            "": None,
            None: None,
        },
    )


def test_price_shape_masks_only_digits_and_letters(spark):
    assert_maps(
        spark,
        prices.price_shape,
        {"645 000€/mo.": "9 9€/a.", "été٧٩ m²": "a9 a²", "": ""},
    )


def test_normalize_date_hyphenates_any_eight_character_string(spark):
    assert_maps(
        spark,
        dates.normalize_date,
        {
            "20210217": "2021-02-17",
            "2021-02-17": "2021-02-17",
            "2021-2-7": "2021--2--7",
            "\U0001f3e1" * 8: "\U0001f3e1" * 4 + ("-" + "\U0001f3e1" * 2) * 2,
            "unknown": "unknown",
            None: None,
        },
    )


def test_calendar_date_accepts_only_valid_iso_dates(spark):
    valid = {
        str(day): day
        for day in (date.min, date(1582, 10, 10), date(2024, 2, 29), date.max)
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2021-1-01",
        "2021-01-01\n",
        " 2021-01-01",
        "٢٠٢١-٠١-٠١",
    ]
    assert_maps(spark, dates.calendar_date, {**valid, **dict.fromkeys(invalid)})


def test_fold_name_normalizes_case_accents_and_whitespace(spark):
    def fold_with_python(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        return " ".join(
            "".join(c for c in decomposed if unicodedata.category(c)[0] != "M").split()
        )

    names = [*PLACES, "Groß\xa0 Łódź", "İzmir", "ΟΔΟΣ", "서울", "a ́ b"]
    assert_maps(spark, text.fold_name, {name: fold_with_python(name) for name in names})


def test_names_share_a_pattern_iff_edit_distance_is_one(spark):
    names = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé\U0001f3e1", repeat=length)
    ]
    results = apply(spark, text.edit_patterns, "string", names)
    patterns = {
        name: set(map(bytes, result))
        for name, result in zip(names, results, strict=True)
    }
    for short, long in combinations(names, 2):
        if len(short) == len(long):
            is_one_edit = sum(a != b for a, b in zip(short, long, strict=True)) == 1
        else:
            is_one_edit = any(
                long[:i] + long[i + 1 :] == short for i in range(len(long))
            )
        assert bool(patterns[short] & patterns[long]) == is_one_edit, (short, long)


def test_likely_date_parses_alternate_formats_day_first(spark):
    valid = ["2021-2-7", " 2021-02-07\n", "2021-02-07T10:16:00", "07.02.2021", "7/2/21"]
    invalid = [
        "",
        "yesterday",
        "30.02.2021",
        "02/13/21",
        "07.02.1921",
        "2021-02",
        "2021-02-07Tea",
    ]
    expected = dict.fromkeys(valid, date(2021, 2, 7)) | dict.fromkeys(invalid)
    assert_maps(spark, dates.likely_date, expected)
