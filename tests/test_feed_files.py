"""Tests that feed file names and line order are preserved regardless of input splits."""

import gzip
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from listing_lake.plans.ingest import (
    get_quarantine_table,
    get_rejected_lines,
    scan_feed,
    split_feed,
    triage,
)
from listing_lake.sources import dataset
from listing_lake.sources.feed_files import (
    feed_sort_key,
    read_feed,
    restore_feed,
    with_line_numbers,
)
from listing_lake.streaming.loading import start_feed_load
from listing_lake.streaming.replay import replay_feed
from listing_lake.workspace import checkpoint
from tests.builders import make_feed_line, values, write_feed


def make_archive_df(spark, lines):
    rows = [(line_id, name, text) for line_id, (name, text) in enumerate(lines)]
    return spark.createDataFrame(rows, dataset.FEED_LINES_SCHEMA)


def read_numbered_lines(spark, path):
    lines_df = checkpoint(read_feed(spark, path))
    return values(
        with_line_numbers(lines_df, lines_df), "file_name", "line_no", "line_text"
    )


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_order_and_line_numbers_do_not_depend_on_splits(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.openCostInBytes": 0})
    files = {
        "a 100%+.jsonl": [f"é {number}" * (number % 5) for number in range(300)],
        "b.jsonl": ["x" * 1000, "", "last"],
    }
    feed_path = write_feed(tmp_path, files)
    expected = [
        (name, n, text) for name in files for n, text in enumerate(files[name], start=1)
    ]
    assert read_numbered_lines(spark, feed_path) == expected
    sorted_rows = read_feed(spark, feed_path).orderBy(feed_sort_key()).collect()
    assert [row.line_text for row in sorted_rows] == [text for _, _, text in expected]


def test_archive_round_trips_through_many_part_files(
    spark, data_dirs, tmp_path, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 25}
    )
    archive_df = dataset.feed_lines(spark, data_dirs["odd"])
    restore_feed(archive_df, str(tmp_path / "feed"))

    line_counts, expected = Counter(), []
    for name, _, text in values(archive_df, "file_name", "line_id", "line_text"):
        line_counts[name] += 1
        expected.append((name, line_counts[name], text))
    assert len(list(tmp_path.rglob("part-*"))) > 2 * len(line_counts)
    assert read_numbered_lines(spark, str(tmp_path / "feed")) == expected


@pytest.mark.parametrize("streamed", [False, True])
@pytest.mark.parametrize("pieces", [1, 4])
def test_byte_order_mark_is_preserved_at_part_file_boundaries(
    spark, table, tmp_path, configure, pieces, streamed
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": pieces}
    )
    # Synthetic data: the leading byte-order mark makes each line malformed.
    texts = ["\ufeff" + make_feed_line(id=f"{number:02d}") for number in range(40)]
    archive_df = make_archive_df(spark, [("a.jsonl", text) for text in texts])
    if streamed:
        replay_feed(archive_df, partial(start_feed_load, table=table))
    else:
        restore_feed(archive_df, str(tmp_path / "feed"))
        assert len(list(tmp_path.rglob("part-*"))) == pieces
        split_feed(str(tmp_path / "feed"), table, get_quarantine_table(table))
    assert table.read().count() == 0
    assert values(get_quarantine_table(table).read(), "line_no", "line_text") == list(
        enumerate(texts, 1)
    )


def test_long_and_non_ascii_file_names_preserve_sort_order(spark, table, tmp_path):
    names = [
        "",
        "../a",
        "A",
        "a",
        "я" * 45,
        "я" * 100 + "1",
        "я" * 100 + "2",
        "東" * 3000,
    ]
    texts = ["\x1e", "\x1e41\x1e\ufeff", "", make_feed_line()]
    archive_df = make_archive_df(
        spark, [(name, text) for name in reversed(names) for text in texts]
    )
    restore_feed(archive_df, str(tmp_path / "feed"))
    expected = [
        (name, n, text) for name in names for n, text in enumerate(texts, start=1)
    ]
    assert read_numbered_lines(spark, str(tmp_path / "feed")) == expected

    duplicates_df = make_archive_df(
        spark, [(name, make_feed_line(municipality=name)) for name in names[:4:-1]]
    )
    replay_feed(duplicates_df, partial(start_feed_load, table=table), deliveries=1)
    assert values(table.read(), "municipality") == [names[5]]


def test_line_numbers_are_stable_after_cache_loss(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    feed_path = write_feed(
        tmp_path, {name: [make_feed_line(), make_feed_line(), ""] * 40 for name in "ab"}
    )
    with triage(read_feed(spark, feed_path)) as feed:
        rejected_df = get_rejected_lines(feed.lines)
        # Simulate losing all executors. With fewer executors, a new plan would also use new splits.
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        configure({"spark.sql.files.maxPartitionBytes": 3000})
        actual = values(rejected_df, "file_name", "line_no")
    assert actual == [(name, line_no) for name in "ab" for line_no in range(3, 121, 3)]


@pytest.mark.parametrize("ending", ["", "/", "/2021-*/feed.jsonl"])
def test_files_with_same_name_are_identified_and_ordered_by_relative_path(
    spark, tmp_path, ending
):
    root = tmp_path / "é 100%"
    days = [f"2021-02-0{day} a+b" for day in range(1, 7)]
    for day in days:
        write_feed(root / day, {"feed.jsonl": [day]})
    expected = [(f"{day}/feed.jsonl", 1, day) for day in days]
    assert read_numbered_lines(spark, f"{root}{ending}") == expected


def test_single_file_is_identified_by_base_name(spark, tmp_path):
    feed_path = write_feed(tmp_path, {"a b.jsonl": ["one"], "other": ["two"]})
    assert read_numbered_lines(spark, f"{feed_path}/a b.jsonl") == [
        ("a b.jsonl", 1, "one")
    ]


def test_non_utf8_line_is_quarantined_as_valid_utf8(spark, tmp_path):
    # Synthetic data: simulate a scraper that writes Latin-1.
    text = make_feed_line().replace("Bern", "Genève")
    (tmp_path / "a").write_bytes(text.encode("latin-1") + b"\n" + text.encode())
    with triage(read_feed(spark, str(tmp_path))) as feed:
        rejected_df = get_rejected_lines(feed.lines).withColumn(
            "readable", F.is_valid_utf8("line_text")
        )
        actual = values(rejected_df, "line_no", "reject_reason", "readable")
    assert (feed.valid_lines, actual) == (1, [(1, "malformed_json", True)])


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.jsonl.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    expected = [("a.jsonl.gz", 1, "one"), ("a.jsonl.gz", 2, "two")]
    assert read_numbered_lines(spark, str(tmp_path)) == expected


def test_scan_counts_skipped_lines(spark, tmp_path):
    feed_path = write_feed(
        tmp_path,
        {"a": ["", make_feed_line(living_area="80"), "[]", make_feed_line(id=7)]},
    )
    scan = scan_feed(spark, feed_path)
    assert scan.skipped_lines == 2
    assert values(scan.records, "line_no", "id", "living_area") == [
        (2, "a", None),
        (4, None, 100),
    ]
