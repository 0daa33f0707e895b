"""Tests comparing JSON decoding with Python's parser. All lines, valid or not, are synthetic."""

import json
import random
from collections import Counter

import pytest

from listing_lake.operators import decoding
from listing_lake.schema import SCRAPED_FIELDS
from listing_lake.sources.dataset import FEED_LINES_SCHEMA
from tests import odd_data
from tests.builders import make_df, make_feed_line, values
from tests.comparison import assert_same_rows


def make_feed_lines_df(spark, lines):
    rows = [
        {"line_id": n, "file_name": "f", "line_text": line}
        for n, line in enumerate(lines)
    ]
    return make_df(spark, FEED_LINES_SCHEMA, rows)


def parse_with_python(line):
    try:
        value = json.loads(line.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_raw_field(record, field):
    value = record.get(field)
    if field == "living_area":
        return float(value) if type(value) in (int, float) else None
    return value if isinstance(value, str) else None


def generate_corrupted_lines(count):
    """Yield JSON lines fuzzed with a few random insertions, deletions or substitutions."""
    rng = random.Random(7)
    valid_lines = [
        make_feed_line(),
        '{"id":"a\\"b\\\\","x":{"y":[1,"}"]},"living_area":-1.5e1}',
        '{"id":""}',
    ]
    fragments = ["", "", *'"\\{}[],: \t-+.0e', "null", "NaN", '\\"', '"id":']
    for _ in range(count):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = line[:pos] + rng.choice(fragments) + line[pos + rng.randint(0, 1) :]
        yield line


def test_decode_lines_matches_python_parser(spark):
    lines = [*odd_data.LINES, *generate_corrupted_lines(20_000)]
    expected = [
        (line, *(get_raw_field(record, field) for field in SCRAPED_FIELDS))
        for line in lines
        if (record := parse_with_python(line)) is not None
    ]
    decoded_df = decoding.decode_lines(make_feed_lines_df(spark, lines)).filter(
        "well_formed"
    )
    assert_same_rows(
        decoded_df.select("line_text", *SCRAPED_FIELDS).collect(), expected
    )


def test_profiled_keys_and_types_match_python_parser(spark):
    lines = [*odd_data.LINES, *generate_corrupted_lines(20_000)]
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    expected = Counter(
        (key, json_types.get(type(value), "number"))
        for line in lines
        for key, value in (parse_with_python(line) or {}).items()
    )
    actual = decoding.profile_json_schema(make_feed_lines_df(spark, lines)).collect()
    assert {(row.json_key, row.json_type): row.line_count for row in actual} == expected


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (make_feed_line(extra=[1]), None),
        (make_feed_line(living_area=" 8e1 ", municipality=""), None),
        (make_feed_line(living_area=True), None),
        (make_feed_line() + " retry", "malformed_json"),
        ("{}", "missing_field"),
        (make_feed_line(id=12, municipality=None), "missing_field"),
        (make_feed_line(id=12, raw_price="none"), "wrong_type"),
        (make_feed_line(living_area="84d"), "wrong_type"),
        (make_feed_line(raw_price="none", living_area=0), "no_price"),
        (make_feed_line(raw_price="1\xa0000", living_area=0), "unparsable_price"),
        (make_feed_line(raw_price="0", living_area=False), "non_positive_area"),
        (make_feed_line(living_area=float("nan")), "non_positive_value"),
        (make_feed_line(raw_price="1", living_area=1000), "non_positive_value"),
    ],
)
def test_reject_reason_is_first_failed_validation(spark, text, reason):
    assert (
        decoding.label_lines(make_feed_lines_df(spark, [text])).first().reject_reason
        == reason
    )


def test_field_errors_reports_every_invalid_field(spark):
    line = '{"id":1,"raw_price":null,"living_area":"big","property_type":[],"municipality":NaN}'
    errors_df = decoding.field_errors(
        make_feed_lines_df(spark, [line, make_feed_line(), "{"])
    )
    assert values(errors_df, "field", "found") == [
        ("id", "number"),
        ("living_area", "string"),
        ("municipality", "number"),
        ("property_type", "array"),
        ("raw_price", "null"),
        ("scraping_date", "absent"),
    ]
