"""Incremental loads, upserts, backfills and rollbacks for the stored listings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.conversion import convert_records, get_first_valid_scrapes
from listing_lake.operators.keys import anti_join_on_id
from listing_lake.plans import loads
from listing_lake.plans.ledger import LoadLedger
from listing_lake.plans.type_summary import TypeSummary
from listing_lake.plans.undo import LineageTable
from listing_lake.sources import dataset


def insert_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged rows with new ids, and return the table with the inserted rows flagged."""
    table = dataset.copy_stored_listings(spark, data_dir)
    insert_result = loads.insert_new(table, dataset.staged_listings(spark, data_dir))
    return table.read().withColumn("inserted", insert_result.inserted.holds_row())


def unstored_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid scrape of each new id, as a dry run of ``append_scrapes``."""
    first_scrapes = get_first_valid_scrapes(dataset.raw_listings(spark, data_dir))
    return anti_join_on_id(first_scrapes, dataset.stored_listings(spark, data_dir))


def append_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first valid scrape of each new id, and return the table."""
    table = dataset.copy_stored_listings(spark, data_dir)
    loads.insert_new(
        table, convert_records(dataset.raw_listings(spark, data_dir)), order="seq"
    )
    return table.read()


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows, and return the table with the merge action for each id."""
    table = dataset.copy_stored_listings(spark, data_dir)
    changes = loads.upsert(table, dataset.staged_listings(spark, data_dir))
    merged = table.read().join(changes.select("id", "action"), "id", "left")
    return merged.fillna({"action": "unchanged"})


def resume_batch_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between writing a load's rows and its ledger entry, then resume.

    Returns the final ledger, which matches that of an uninterrupted run.
    """
    staged = dataset.staged_listings(spark, data_dir)
    interrupted_ledger = LoadLedger(dataset.copy_stored_listings(spark, data_dir))
    pending_loads = interrupted_ledger.prepare(staged)
    for load in pending_loads:
        interrupted_ledger.append(load)
        if load.number > len(pending_loads) // 2:
            break
        interrupted_ledger.record(load)

    resumed_ledger = LoadLedger(interrupted_ledger.table.reopened())
    resumed_ledger.apply(staged)
    return resumed_ledger.read().drop("number")


def update_stats_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged loads, and return a snapshot of the property type statistics after each."""
    ledger = LoadLedger(dataset.copy_stored_listings(spark, data_dir))
    summary = TypeSummary(ledger)
    ledger.apply(dataset.staged_listings(spark, data_dir))
    summary.catch_up()
    return summary.read()


def incremental_load_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scrapes dated after the table's high-water mark, and return the inserted rows."""
    table = dataset.copy_stored_listings(spark, data_dir)
    return loads.load_after_mark(
        table, dataset.raw_listings(spark, data_dir)
    ).inserted.rows


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2023-01-01",
    last_date: str = "2023-03-31",
) -> DataFrame:
    """Backfill an inclusive range of scraping dates from the raw scrapes, and return the table."""
    table = dataset.copy_stored_listings(spark, data_dir)
    loads.backfill(table, dataset.raw_listings(spark, data_dir), first_date, last_date)
    return table.read()


def undo_load(
    spark: SparkSession, data_dir: str, load_date: str = "2024-09-30"
) -> DataFrame:
    """Apply the staged loads, roll one back, and return the table with its load lineage."""
    staged = dataset.staged_listings(spark, data_dir)
    table = dataset.copy_stored_listings(spark, data_dir, LineageTable)
    table.apply(staged)
    table.undo(date.fromisoformat(load_date), staged)
    return table.read().fillna({"reinstated": False})


def replay_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scrapes rejected for tabs or non-breaking spaces in the price; return inserted rows."""
    table = dataset.copy_stored_listings(spark, data_dir)
    return loads.replay_repaired(table, dataset.raw_listings(spark, data_dir))
