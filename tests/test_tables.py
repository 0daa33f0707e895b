"""Tests for versioned tables."""

from posixpath import dirname

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from listing_lake.operators.constraints import ConstraintError
from listing_lake.plans import maintenance
from listing_lake.settings import FilterSettings
from listing_lake.sources import keyed_table
from listing_lake.sources.journal import ConcurrentWriteError, Journal
from listing_lake.sources.table import Batch
from tests.builders import LISTING, listings, values


def test_table_without_versions_is_empty(table):
    assert (table.version, table.read().count()) == (0, 0)


def test_columns_are_matched_by_name(spark, table):
    df = listings(spark, {"id": "a"})
    table.append(df.select(F.lit(1).alias("extra"), *reversed(df.columns)))
    assert table.reopened().read().first().asDict() == LISTING


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.append(listings(spark, {"id": "a"}, {"id": "b"}))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 'b'"))
    assert (values(snapshot_df, "id"), values(table.reopened().read(), "id")) == (
        ["a", "b"],
        ["b"],
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([{"id": "x"}, {"id": "x"}], "1 repeated ids"),
        ([{"id": None}], "1 rows with nulls"),
        ([{"price": None}, {}], "1 rows with nulls"),
    ],
)
def test_constraint_violation_prevents_commit(spark, table, rows, message):
    table.append(listings(spark, {"id": "old"}))
    with pytest.raises(ConstraintError, match=message):
        table.replace(listings(spark, *rows))
    assert values(table.reopened().read(), "id") == ["old"]


def test_writes_enforce_unique_ids(spark, table):
    table.append(listings(spark, {"id": "a"}, {"id": "b"}))
    incoming_df = listings(spark, *({"id": key, "price": 1.0} for key in "abc"))
    with pytest.raises(ConstraintError, match="2 ids are stored already"):
        table.append(incoming_df)

    assert table.insert_absent(incoming_df).count == 1
    table.replace_where(F.col("id") == "b", incoming_df)
    assert values(table.reopened().read(), "id", "price") == [
        ("a", 500_000),
        ("b", 1),
        ("c", 1),
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(listings(spark, {"id": "old"}))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("price", F.raise_error("disk full")))
    assert values(table.reopened().read(), "id") == ["old"]


def test_write_from_stale_version_raises_concurrent_write_error(spark, table):
    concurrent_writer = table.reopened()
    concurrent_writer.append(listings(spark, {"id": "a"}))
    with pytest.raises(ConcurrentWriteError):
        table.append(listings(spark, {"id": "a"}))
    assert values(table.reopened().read(), "id") == ["a"]


def test_committed_batches_are_tracked_per_writer_across_versions(spark, table):
    table.append(listings(spark, {}), Batch("one", 4))
    table.replace(table.read())
    batches = [Batch("one", 3), Batch("one", 4), Batch("one", 5), Batch("two", 0)]
    assert list(map(table.reopened().holds, batches)) == [True, True, False, False]


def test_upsert_preserves_existing_files_and_journals_only_directories(spark, table):
    table.append(listings(spark, {"id": "a"}, {"id": "b"}).coalesce(1))
    table.append(listings(spark, {"id": "c"}))
    original_files = table.read().inputFiles()
    table.upsert(listings(spark, {"id": "a", "price": 1.0}, {"id": "d", "price": 2.0}))
    assert dict(values(table.read(), "id", "price")) == {
        "a": 1,
        "b": 500_000,
        "c": 500_000,
        "d": 2,
    }
    assert set(original_files) < set(table.read().inputFiles())
    journal_paths = Journal(spark, f"{table.location}/versions").record(table.version)[
        "paths"
    ]
    assert [dirname(path) for path in journal_paths] == [f"{table.location}/data"] * 3


@pytest.mark.parametrize(("fold_share", "base_stays"), [(1000, True), (0.1, False)])
def test_changes_apply_in_order_before_and_after_compaction(
    spark, table, monkeypatch, fold_share, base_stays
):
    def make_listings(price, ids):
        return listings(spark, *({"id": key, "price": price} for key in ids))

    monkeypatch.setattr(keyed_table, "FOLD_SHARE", fold_share)
    base_write = table.append(make_listings(1.0, "abcde"))
    table.upsert(make_listings(2.0, "abf"))
    table.replace_where(F.col("id").isin("b", "c", "d"), make_listings(3.0, "ade"))
    table.insert_absent(make_listings(4.0, "acg"))
    table.upsert(make_listings(5.0, "g"))
    expected = [("a", 2), ("c", 4), ("d", 3), ("e", 1), ("f", 2), ("g", 5)]
    assert values(table.read(), "id", "price") == expected

    table.compact()
    assert values(table.reopened().read(), "id", "price") == expected
    assert (base_write.path not in table.unused_folders()) == base_stays


def test_base_directory_stays_referenced_until_compaction(spark, table):
    base_write = table.append(
        listings(spark, {"id": "a"}, {"id": "b"}).repartitionByRange(2, "id")
    )
    uncommitted_write = table.stage(listings(spark, {"id": "c"}))
    table.upsert(listings(spark, {"id": "a"}))
    assert table.unused_folders() == [uncommitted_write.path]

    table.compact()
    assert (values(table.read(), "id"), len(table.read().inputFiles())) == (
        ["a", "b"],
        1,
    )
    assert base_write.path in table.unused_folders()


def test_compaction_skips_large_writes(spark, table, monkeypatch):
    monkeypatch.setattr("listing_lake.sources.table.SMALL_WRITE_BYTES", 10_000)
    large_files = table.append(
        listings(spark, *[{}] * 5000).coalesce(1)
    ).rows.inputFiles()
    for key in "abc":
        table.append(listings(spark, {"id": key}).coalesce(1))
    table.compact()
    compacted_df = table.reopened().read()
    assert set(large_files) < set(compacted_df.inputFiles())
    assert (len(compacted_df.inputFiles()), compacted_df.count()) == (2, 5003)


def test_filter_in_place_applies_settings_and_is_idempotent(spark, table):
    table.append(listings(spark, {}, {"property_type": "loft"}))
    settings = FilterSettings(valid_property_types=["loft"])
    assert [maintenance.filter_in_place(table, settings) for _ in range(2)] == [1, 1]
    assert values(table.reopened().read(), "property_type") == ["loft"]


def test_month_filter_prunes_partitions(spark, tmp_path):
    dates = ["2021-02-17", "2021-03-01", "2021-02-30"]
    monthly_table = maintenance.get_monthly_table(spark, str(tmp_path))
    listings_df = listings(spark, *({"scraping_date": day} for day in dates))
    for _ in range(2):
        maintenance.write_by_month(listings_df, monthly_table)
    assert values(monthly_table.read(), "month") == ["2021-02", "2021-03", "undated"]

    for part_file in tmp_path.rglob("month=2021-03/part-*"):
        part_file.write_bytes(b"made unreadable for the test")
    assert (
        values(monthly_table.read().filter("month = '2021-02'"), "scraping_date")
        == dates[:1]
    )
