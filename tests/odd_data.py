"""Generate a small dataset with a high rate of edge cases, ties and duplicates.

All values, including the malformed JSON lines, are synthetic. Unlike in real data, sequence
numbers are uncorrelated with date and file order, and the keys are skewed: one id and one
municipality each account for about a third of the rows.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from listing_lake.schema import LISTING_SCHEMA, RAW_SCHEMA, SCRAPED_FIELDS
from listing_lake.sources.dataset import FEED_LINES_SCHEMA, FILTER_SETTINGS_SCHEMA

STAGED_SCHEMA = f"row_id bigint, {LISTING_SCHEMA}, load_date date"
_SCHEMAS = {
    "raw_listings": RAW_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "staged_listings": STAGED_SCHEMA,
    "stored_listings": LISTING_SCHEMA,
    "filter_settings": FILTER_SETTINGS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}

IDS = ["", " ", "7", "007", "7 ", "A1", "a1", "1e3", "\U0001f3e1", "￮"]
PRICE_TEXTS = [
    *(
        "",
        "on request",
        "m²",
        "0€",
        "1",
        "-900",
        "1,250,000",
        "3 rooms 500 000",
        "1 200.75",
    ),
    *("450\t000", "450\n000", "450\xa0000€", "0 0", " 450  000\xa0€ ", "9" * 400),
    *("٧٩٥ ٠٠٠€", "８９０ 000", "\U0001d7d7\U0001d7ce\U0001d7ce 000", "٧٩٥\xa0٠٠٠"),
]
AREAS = [0.0, -0.0, -5.0, nan, inf, -inf, 1e-9, 1e12]
TYPES = ["studio", "House", "house ", "", "maison d'hôte"]
PLACES = [
    *(
        "",
        " ",
        "ZÜRICH",
        "Zürich",
        " Zurich\t",
        "Zurch",
        "Zürch",
        "Zrch",
        "Zrcz",
        "Zuricho",
    ),
    *("Val  d'Or", "Val d'Or", 'the "Bay"', "\U0001f3e1", "￮", "x" * 150, "x" * 151),
]
DATES = [
    *(
        "",
        "unknown",
        "20211345",
        "2021-2-7",
        "2021-02-30",
        "2020-03-05",
        "20200306",
        "2024-02-29",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1969-12-31",
        " 2021-05-05",
        "2021-05-05\n",
        "2023-02-3x",
    ),
    *(
        "2021-05-05T10:00:00",
        "٢٠٢١-٠٥-٠٥",
        "\U0001f3e1" * 8,
        "2023-01-01",
        "2023-03-31",
    ),
    *("31.12.2019", "01/02/23", "30.02.2021"),
]
FILE_NAMES = [
    "a.jsonl",
    "B.jsonl",
    "a b+c%20.jsonl",
    "é/*=1.jsonl.gz",
    "_hidden",
    "007",
    "",
]

_VALID_JSON_MEMBERS = (
    '"id":"k","raw_price":"400 000","living_area":80,"property_type":"house",'
    '"municipality":"Bern","scraping_date":"20210505"'
)
_AREA_VALUES = [
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "-INF",
        "+INF",
        "nan",
        "-NaN",
        "1e400",
        "8E1",
    ),
    *(
        "01",
        "1.",
        ".5",
        "+1",
        "0x10",
        "true",
        "false",
        "True",
        "null",
        "[80]",
        '{"a":1,"a":2}',
    ),
    *(
        '"84.5"',
        '" 84 "',
        '"8e1"',
        '"84d"',
        '"84,5"',
        '""',
        '"-nAn"',
        '"+INF"',
        '"Infinity"',
    ),
    *(
        '".5"',
        '"5."',
        '"."',
        '"0x10"',
        '"1_0"',
        '"٨٠"',
        '"true"',
        '"\\t84\\n"',
        "1" + "0" * 30,
    ),
]
_OTHER_MEMBERS = [
    *(
        '"id":12',
        '"id":null',
        '"id":"a","id":"b"',
        '"id":1,"id":"c"',
        '"ID":"x"',
        '"":0',
    ),
    *(
        '"\\u0069d":"escaped"',
        '"id":"q\\" r\\\\"',
        '"id":"\\u0022 s"',
        '"id":"a\tb"',
        '"id":"\\x"',
    ),
    *(
        '"id":" padded "',
        '"id":"{\\"a\\":1}"',
        '"id":"\\ud83c\\udfe1"',
        '"x":"}"',
        '" id":5',
    ),
    *(
        '"agent":{"id":1,"id":2}',
        '"tags":[1,]',
        '"tags":[-INF]',
        '"note":"-INF, +Infinity,}"',
        "",
    ),
    *(
        '"reached_end":true',
        '"syntax_error":"x"',
        '"rooms":1,"rooms":"1"',
        '/* note */ "a":1',
    ),
]
LINES = [
    *(
        "",
        "  ",
        "null",
        "12",
        '"text"',
        "<html>}",
        "{",
        "}",
        "{}",
        "{ \t}",
        "{,}",
        "{}{}",
        "{} }",
    ),
    *(
        f"[{{{_VALID_JSON_MEMBERS}}}]",
        f"[{{{_VALID_JSON_MEMBERS}}}",
        f"{{{_VALID_JSON_MEMBERS}",
        f"{{{_VALID_JSON_MEMBERS}}}".replace('"', "'"),
    ),
    *(
        f"{{{_VALID_JSON_MEMBERS}}}{suffix}"
        for suffix in (",", " retry", "}", "]", ",0]", "{}", ',"members":{}')
    ),
    *(
        f"\xa0 {{{_VALID_JSON_MEMBERS}}} ",
        f'{{{_VALID_JSON_MEMBERS},"reached_end":true}} }}',
        f'{{{_VALID_JSON_MEMBERS},"a":{{"b":1}}',
    ),
    *(f'{{{_VALID_JSON_MEMBERS},"living_area":{value}}}' for value in _AREA_VALUES),
    *(f"{{{_VALID_JSON_MEMBERS},{member}}}" for member in _OTHER_MEMBERS),
]


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every table to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )


def generate_edge_case_tables(seed: int = 1, size: int = 1200) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    gen = _RowGenerator(seed, size)
    lines = LINES + [
        json.dumps(gen.scrape(gen.day()), ensure_ascii=n % 2) for n in range(size)
    ]
    stored_ids = IDS[::2] + [f"id{2 * n}" for n in range(size)]
    return {
        "raw_listings": [gen.raw(seq) for seq in gen.positions(2 * size)],
        "feed_lines": [
            {"line_id": line_id, "file_name": gen.choice(FILE_NAMES), "line_text": line}
            for line_id, line in zip(gen.positions(len(lines)), lines, strict=True)
        ]
        + [{"line_id": 2**62, "file_name": "only blank", "line_text": ""}],
        "staged_listings": [gen.staged(row_id) for row_id in gen.positions(size)]
        + [{"row_id": 2**62, "load_date": date(2024, 8, 15)}],
        "stored_listings": [gen.stored(listing_id) for listing_id in stored_ids],
        "filter_settings": [
            _make_settings_row(
                "plain", 500, 15000, ["apartment", "house"], "2020-03-05"
            ),
            _make_settings_row(
                "odd types", 0, inf, ["", None, "maison d'hôte", ""], ""
            ),
            _make_settings_row("one price", 5000, 5000, ["house"], "2022"),
            _make_settings_row("swapped", 15000, 500, ["house"], ""),
            _make_settings_row("no types", 500, 15000, [], ""),
        ],
    }


def _make_settings_row(*values: object) -> dict:
    names = (column.split()[0] for column in FILTER_SETTINGS_SCHEMA.split(", "))
    return dict(zip(names, values, strict=True))


class _RowGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self._ids = size // 3

    def positions(self, count: int) -> list[int]:
        return self.sample(range(-(2**40), 2**60), count)

    def day(self) -> date:
        return date(2022, 1, 1) + timedelta(self.randrange(600))

    def scrape(self, scraping_date: date) -> dict:
        raw_price = f"{self._price():,.0f}€/mo.".replace(",", " ")
        record = {
            **self._names(scraping_date),
            "id": self._id(),
            "raw_price": self._rarely(PRICE_TEXTS, raw_price),
            "living_area": self._rarely(AREAS, self._area()),
        }
        return self._with_gap(record, SCRAPED_FIELDS)

    def raw(self, seq: int) -> dict:
        feed_date = self.day() + timedelta(self.choice([0, 60, 61, 120]))
        lag_days = self.choice([0, 0, 0, 1, 2, 14, 15, 90, -1])
        return {
            "seq": seq,
            "feed_date": feed_date,
            **self.scrape(feed_date - timedelta(lag_days)),
        }

    def stored(self, listing_id: str) -> dict:
        price, area = self._price(), self._area()
        edge_unit_prices = [
            499.99,
            500.0,
            15000.0,
            15000.01,
            0.01,
            30000.0,
            1e15,
            5000.123456,
            inf,
        ]
        return {
            **self._names(self.day()),
            "id": listing_id,
            "price": self._rarely([1.0, 1e18, inf], price, 0.01),
            "living_area": self._rarely([0.5, 1e300, inf], area, 0.02),
            "price_per_square_meter": self._rarely(
                edge_unit_prices, round(price / area, 2)
            ),
        }

    def staged(self, row_id: int) -> dict:
        row = self.stored(self._id())
        measure = self.choice(["price", "living_area", "price_per_square_meter"])
        row[measure] = self._rarely(AREAS, row[measure])
        load_date = date(2024, self.choice([7, 8, 9, 10]), 1)
        return {
            **self._with_gap(row, list(row)),
            "row_id": row_id,
            "load_date": load_date,
        }

    def _id(self) -> str:
        return self._rarely(
            ["hot"], self._rarely(IDS, f"id{self.randrange(self._ids)}"), 1 / 3
        )

    def _names(self, scraping_date: date) -> dict:
        municipality = self._rarely(
            ["Zürich"], f"{self.choice('ABCDEFGH') * 2}wil", 1 / 3
        )
        return {
            "scraping_date": self._rarely(DATES, scraping_date.isoformat()),
            "property_type": self._rarely(TYPES, self.choice(["apartment", "house"])),
            "municipality": self._rarely(PLACES, municipality),
        }

    def _price(self) -> float:
        return 400_000.0 + 4_000 * self.randrange(-10, 11)

    def _area(self) -> float:
        return self.choice(
            [80.0, 80.0, 80.0, 69.9, 70.0, 80.5, 90.99, 91.0, 160.0, 25.6]
        )

    def _rarely(self, edge_values: Sequence, default: object, probability: float = 0.1):
        return self.choice(edge_values) if self.random() < probability else default

    def _with_gap(self, row: dict, fields: Sequence[str]) -> dict:
        return {**row, self.choice(fields): None} if self.random() < 0.05 else row
