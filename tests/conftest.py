"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from listing_lake.session import session_builder
from listing_lake.sources.listing_table import ListingTable
from tests import odd_data
from tests.builders import make_feed_line, write_feed


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Dataset directories by name: three scale factors, an edge-case dataset and an empty one."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_data.write_tables(edge_case_dir, odd_data.generate_edge_case_tables())
    odd_data.write_tables(empty_dir, {})
    paths = {
        "small": data_root / "sf0.001",
        "medium": data_root / "sf0.01",
        "large": data_root / "sf0.1",
        "odd": edge_case_dir,
        "empty": empty_dir,
    }
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture
def table(spark, tmp_path) -> ListingTable:
    """A listing table with no commits, at a path that requires escaping."""
    return ListingTable(spark, str(tmp_path / "listings 100%"))


@pytest.fixture
def feed(tmp_path):
    """Two sample feed files with a truncated line, an unparseable price and a duplicate id."""
    day1_lines = [
        make_feed_line(),
        '{"id": ',
        make_feed_line(id="b", raw_price="ask"),
        make_feed_line(id="c", property_type="loft"),
    ]
    day2_lines = [
        make_feed_line(raw_price="1"),
        make_feed_line(id="b", property_type="house", municipality="Aarau"),
    ]
    return write_feed(tmp_path / "feed", {"1.jsonl": day1_lines, "2.jsonl": day2_lines})


@pytest.fixture
def configure(spark):
    """A function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
