"""Tests that loads report their results and are idempotent and resumable."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from listing_lake.operators import keys
from listing_lake.operators.constraints import ConstraintError, enforce_constraints
from listing_lake.plans import loads, maintenance
from listing_lake.plans.ledger import LoadLedger
from listing_lake.plans.type_summary import TypeSummary
from listing_lake.plans.undo import LineageTable
from listing_lake.queries import loads_sql
from listing_lake.sources import dataset
from tests.builders import listings, offers, scrapes, values
from tests.comparison import assert_matches_sql, assert_same_rows


def backfill_spring(table, records):
    loads.backfill(table, records, "2022-03-01", "2022-05-31")


@pytest.mark.parametrize(
    ("load", "source"),
    [
        (loads.insert_new, dataset.staged_listings),
        (loads.upsert, dataset.staged_listings),
        (loads.load_after_mark, dataset.raw_listings),
        (loads.replay_repaired, dataset.raw_listings),
        (backfill_spring, dataset.raw_listings),
    ],
)
def test_load_is_idempotent(spark, data_dirs, load, source):
    table = dataset.copy_stored_listings(spark, data_dirs["small"])
    snapshots = [table.read().collect()]
    for _ in range(2):
        load(table, source(spark, data_dirs["small"]))
        snapshots.append(table.read().collect())
    assert sorted(snapshots[0]) != sorted(snapshots[1]) == sorted(snapshots[2])
    assert enforce_constraints(table.read()) == len(snapshots[2])


@pytest.mark.parametrize("load", [loads.insert_new, loads.upsert])
def test_load_raises_error_naming_missing_columns(spark, table, load):
    with pytest.raises(ConstraintError, match="municipality, price$"):
        load(table, offers(spark, {}).drop("price", "municipality"))
    assert table.reopened().version == 0


def test_insert_counts_existing_and_duplicate_ids_as_loadable(spark, table):
    table.append(listings(spark, {"id": "a"}))
    staged_df = offers(
        spark,
        {"price": 1.0},
        {"id": "b", "price": 0.0},
        {"id": "b", "price": 2.0},
        {"id": "b"},
    )
    result = loads.insert_new(table, staged_df)
    assert (result.loadable_rows, result.inserted.count) == (3, 1)
    assert values(table.read(), "id", "price") == [("a", 500_000), ("b", 2)]


def test_backfill_does_not_rewrite_existing_files(spark, data_dirs, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = dataset.copy_stored_listings(spark, data_dirs["small"])
    maintenance.cluster_by_date(table)
    files_before = set(table.read().inputFiles())
    raw_df = dataset.raw_listings(spark, data_dirs["small"])
    loads.backfill(table, raw_df, "2023-01-01", "2023-03-31")
    assert len(files_before) == 8 and files_before < set(table.read().inputFiles())
    assert_matches_sql(table.read(), loads_sql.BACKFILL_DATE_RANGE, data_dirs["small"])


@pytest.mark.parametrize(
    ("load", "rows"),
    [
        (loads.insert_new, offers),
        (loads.upsert, offers),
        (loads.load_after_mark, scrapes),
        (backfill_spring, scrapes),
    ],
)
def test_load_into_large_table_reads_source_once(spark, table, monkeypatch, load, rows):
    monkeypatch.setattr(keys, "FEW_FILES", 0)
    table.append(listings(spark, {"id": "a"}))
    source_df = rows(
        spark, *({"id": key, "scraping_date": "2022-04-01"} for key in "abc")
    )
    rows_read = spark.sparkContext.accumulator(0)
    load(
        table,
        source_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(source_df.schema),
    )
    assert (values(table.read(), "id"), rows_read.value) == (["a", "b", "c"], 3)


def test_undo_leaves_table_as_if_load_never_ran(spark, tmp_path):
    july = date(2024, 7, 31)
    august = date(2024, 8, 31)
    october = date(2024, 10, 31)
    rows = [("a", july), ("b", july), ("a", august), ("c", august), ("a", october)]
    staged_df = offers(spark, *({"id": key, "load_date": day} for key, day in rows))
    table = LineageTable(spark, str(tmp_path))
    table.apply(staged_df)

    table.undo(august, staged_df)
    assert values(table.read(), "id", "load_date") == [("a", july), ("b", july)]
    with pytest.raises(PySparkException):
        table.undo(
            july,
            staged_df.withColumn("price", F.raise_error("disk full").cast("double")),
        )
    assert table.reopened().loads() == {july, october}

    table.undo(july, staged_df)
    version = table.version
    table.undo(july, staged_df)
    table.undo(date(2020, 1, 1), staged_df)
    assert values(table.read(), "id", "load_date", "reinstated") == [
        ("a", october, True)
    ]
    assert table.reopened().version == version


def test_high_water_mark_is_latest_valid_date(spark, table):
    table.append(
        listings(spark, {"scraping_date": "unknown"}, {"scraping_date": "2099-13-01"})
    )
    raw_df = scrapes(spark, {}, {"id": "future", "scraping_date": "2099-01-01"})
    first_load = loads.load_after_mark(table, raw_df)
    assert (first_load.old_mark, first_load.new_mark) == (None, date(2021, 2, 17))

    raw_df = scrapes(spark, {"id": "late"}, {"id": "new", "scraping_date": "20210218"})
    second_load = loads.load_after_mark(table, raw_df)
    assert (second_load.old_mark, second_load.new_mark) == (
        date(2021, 2, 17),
        date(2021, 2, 18),
    )
    assert values(second_load.inserted.rows, "id") == ["new"]


def test_unrepairable_records_stay_in_quarantine(spark, table):
    raw_df = scrapes(
        spark,
        {"raw_price": "0\t0"},
        {"raw_price": "1\t000", "living_area": -1.0},
        {"raw_price": "2\xa0000"},
        {"id": "never rejected"},
    )
    assert values(loads.replay_repaired(table, raw_df), "seq", "price") == [(2, 2000)]
    assert values(loads.get_unrepaired_table(table).read(), "seq", "reject_reason") == [
        (0, "non_positive_value"),
        (1, "non_positive_area"),
    ]


@pytest.mark.parametrize("steps_done", [0, 1, 4, 5, 9])
def test_loads_resume_after_interruption_at_any_step(spark, data_dirs, steps_done):
    data_dir = data_dirs["odd"]
    staged_df = dataset.staged_listings(spark, data_dir)
    baseline, interrupted = (
        LoadLedger(dataset.copy_stored_listings(spark, data_dir)) for _ in range(2)
    )
    baseline.apply(staged_df)

    prepared = interrupted.prepare(staged_df)
    steps = [
        (step, load)
        for load in prepared
        for step in (interrupted.append, interrupted.record)
    ]
    for step, load in steps[:steps_done]:
        step(load)
    resumed = LoadLedger(interrupted.table.reopened())
    resumed.apply(staged_df)

    assert_matches_sql(
        resumed.read().drop("number"), loads_sql.RESUME_BATCH_LOADS, data_dir
    )
    assert_same_rows(resumed.table.read().collect(), baseline.table.read().collect())
    assert {load for _, load in steps[:steps_done]} <= set(resumed.finished())


def test_summary_updates_incrementally_across_runs(spark, data_dirs):
    data_dir = data_dirs["odd"]
    staged_df = dataset.staged_listings(spark, data_dir)
    table = dataset.copy_stored_listings(spark, data_dir)
    for cutoff_date in ("2024-07-31", "2024-08-31", "2024-08-31", "2024-12-31"):
        ledger = LoadLedger(table.reopened())
        summary = TypeSummary(ledger)
        ledger.apply(staged_df.filter(staged_df.load_date <= cutoff_date))
        summary.catch_up()
    assert_matches_sql(summary.read(), loads_sql.UPDATE_STATS_PER_LOAD, data_dir)
