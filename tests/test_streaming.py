"""Tests that streaming jobs match batch results regardless of batching, crashes or state store."""

import logging
import re
from datetime import date, timedelta
from functools import partial
from itertools import takewhile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from listing_lake import session
from listing_lake.operators.constraints import enforce_constraints
from listing_lake.plans.ingest import get_quarantine_table
from listing_lake.queries import all_queries, feed_sql, refresh_sql, streams_sql
from listing_lake.queries.common_sql import SCRAPES_CTES
from listing_lake.sources import dataset
from listing_lake.sources.feed_files import stream_feed
from listing_lake.sources.files import Folder
from listing_lake.sources.table import Table
from listing_lake.streaming import (
    archive,
    events,
    loading,
    monitoring,
    replay,
    sink,
    state,
)
from tests.builders import (
    make_df,
    make_feed_line,
    listings,
    offers,
    scrapes,
    values,
    write_feed,
)
from tests.comparison import assert_matches_sql, sql_statements

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


@pytest.fixture
def crashes(monkeypatch):
    """Inject a failure after each table commits its second micro-batch, then restart the jobs.

    The checkpoint has not yet recorded that batch as complete, so Spark replays it.
    """
    crashed_locations = set()
    original_commit = Table._commit
    original_run_to_end = replay._run_to_end

    def commit_then_crash(table, paths, batch=None):
        original_commit(table, paths, batch)
        if batch and batch.number == 1 and table.location not in crashed_locations:
            crashed_locations.add(table.location)
            raise OSError("crash made up for the test")

    def run_with_restarts(jobs, stream):
        try:
            original_run_to_end(jobs, stream)
        except StreamingQueryException as exc:
            assert "made up for the test" in str(exc)
            run_with_restarts(jobs, stream)

    monkeypatch.setattr(Table, "_commit", commit_then_crash)
    monkeypatch.setattr(replay, "_run_to_end", run_with_restarts)
    return crashed_locations


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_batch_replay_is_idempotent(spark, data_dirs, crashes, monkeypatch, name):
    # Also exercise the state store that the jobs use on a cluster.
    monkeypatch.setattr(session, "is_local", lambda _: False)
    result_df = STREAMING_QUERIES[name](spark, data_dirs["odd"])
    assert crashes
    assert_matches_sql(result_df, sql_statements()[name], data_dirs["odd"])


def test_invalid_lines_are_quarantined_exactly_once(spark, data_dirs, crashes):
    table = dataset.copy_stored_listings(spark, data_dirs["odd"])
    lines_df = dataset.feed_lines(spark, data_dirs["odd"])
    replay.replay_feed(
        lines_df,
        lambda stream_df: loading.start_feed_load(stream_df, table.reopened()),
        deliveries=2,
    )
    assert len(crashes) == 2
    assert_matches_sql(
        get_quarantine_table(table).read(),
        feed_sql.QUARANTINE_REJECTS,
        data_dirs["odd"],
    )
    assert_matches_sql(
        table.reopened().read(), streams_sql.STREAM_FEED_LOAD, data_dirs["odd"]
    )


def get_plans_since(spark, marker_column):
    """Return the physical plans executed since the last query containing `marker_column`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    return list(takewhile(lambda plan: marker_column not in plan, plans))


def test_feed_load_counts_parsed_lines_in_one_pass(spark, feed, table):
    spark.range(1).toDF("before_the_load").collect()
    loading.start_feed_load(stream_feed(spark, feed), table).awaitTermination()
    cache_scans = [
        plan
        for plan in get_plans_since(spark, "before_the_load")
        if "InMemoryTableScan" in plan
    ]
    writes = [plan for plan in cache_scans if "WriteFiles" in plan]
    assert (len(cache_scans), len(writes)) == (3, 2)


def test_feed_load_counts_and_numbers_edge_case_lines_across_partitions(
    spark, table, tmp_path, configure, caplog
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    caplog.set_level(logging.INFO, "listing_lake")
    # Synthetic edge cases: a duplicate line, a null id, a null field, a blank line, truncated JSON.
    edge_case_lines = [
        make_feed_line(),
        make_feed_line(),
        make_feed_line(id=None),
        make_feed_line(id="b", municipality=None),
        "",
        '{"id": ',
    ]
    for files in (
        {"1": edge_case_lines, "2": ["", make_feed_line(id="")]},
        {"3": []},
        {"4": [make_feed_line(raw_price="1")]},
    ):
        inbox = write_feed(tmp_path / "inbox", files)
        loading.start_feed_load(stream_feed(spark, inbox), table).awaitTermination()

    assert values(table.read(), "id", "price") == [("", 500_000), ("a", 500_000)]
    rejects = values(get_quarantine_table(table).read(), "file_name", "line_no")
    assert rejects == [("1", 3), ("1", 4), ("1", 5), ("1", 6), ("2", 1)]
    logged_counts = [
        record.args for record in caplog.records if record.name.endswith(".ingest")
    ]
    assert logged_counts == [(8, 5), (0, 0), (1, 0)]


def test_long_running_feed_load_compacts_small_files(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_EVERY_BATCHES", 2)
    table = dataset.copy_stored_listings(spark, data_dirs["odd"])
    lines_df = dataset.feed_lines(spark, data_dirs["odd"])
    replay.replay_feed(
        lines_df, partial(loading.start_feed_load, table=table), deliveries=4
    )
    stored_df = table.read()
    rejects_df = get_quarantine_table(table).read()
    assert len(stored_df.inputFiles()) == len(rejects_df.inputFiles()) == 1
    assert_matches_sql(stored_df, streams_sql.STREAM_FEED_LOAD, data_dirs["odd"])
    assert_matches_sql(rejects_df, feed_sql.QUARANTINE_REJECTS, data_dirs["odd"])


def test_archive_recovers_from_crash_between_table_writes(
    spark, data_dirs, crashes, monkeypatch, tmp_path
):
    original_rename = Folder.rename
    data_dir = str(tmp_path)

    def crash_then_rename(folder, source, target):
        if target == "batch=1" and folder.url not in crashes:
            crashes.add(folder.url)
            raise OSError("crash made up for the test")
        original_rename(folder, source, target)

    monkeypatch.setattr(Folder, "rename", crash_then_rename)
    original_df = dataset.feed_lines(spark, data_dirs["odd"])
    replay.replay_feed(original_df, partial(archive.start_archive, data_dir=data_dir))

    assert len(crashes) == 3
    archived_df = dataset.feed_lines(spark, data_dir).orderBy("line_id").drop("line_id")
    assert (
        archived_df.collect()
        == original_df.orderBy("file_name", "line_id").drop("line_id").collect()
    )
    stored_df = dataset.stored_listings(spark, data_dir)
    assert_matches_sql(stored_df, refresh_sql.LOAD_FEED, data_dirs["odd"])


def test_upsert_handles_out_of_order_records(spark, data_dirs):
    table = dataset.copy_stored_listings(spark, data_dirs["odd"])
    staged_df = dataset.staged_listings(spark, data_dirs["odd"])
    replay.replay_rows(
        staged_df.withColumn("arrival", F.hash("row_id")),
        "arrival",
        lambda stream_df: loading.start_newest_upsert(stream_df, table),
        deliveries=4,
    )
    assert_matches_sql(table.read(), streams_sql.STREAM_UPSERT_NEWEST, data_dirs["odd"])


def test_streaming_upsert_keeps_ids_unique_without_rewriting_files(spark, table):
    base_files = table.replace(
        listings(spark, *[{}] * 3000).repartition(8)
    ).rows.inputFiles()
    updates_df = offers(
        spark, *({"id": f"n{n % 450:04d}", "price": n + 1.0} for n in range(900))
    )

    def start_and_check(stream_df):
        query = loading.start_newest_upsert(stream_df, table)
        query.awaitTermination()
        assert enforce_constraints(table.read()) == 3000
        assert set(base_files) < set(table.read().inputFiles())
        return query

    replay.replay_rows(updates_df, "row_id", start_and_check)
    assert values(table.read().filter("price < 1000"), "price") == list(range(451, 901))


def test_price_events_are_logged_without_reading_the_log(spark, tmp_path):
    table = Table(spark, str(tmp_path), events.PRICE_EVENTS_SCHEMA)
    original_read, table.read = table.read, lambda: pytest.fail("the log was read")
    records_df = scrapes(
        spark, *({"raw_price": price} for price in ("100", "100", "200", "100"))
    )
    replay.replay_rows(
        records_df, "seq", partial(events.start_price_events, table=table)
    )
    assert values(original_read(), "seq", "old_price", "new_price") == [
        (2, 100, 200),
        (3, 200, 100),
    ]


def test_late_future_and_undated_scrapes_are_quarantined(spark, data_dirs, tmp_path):
    table = Table(spark, str(tmp_path), monitoring.QUARANTINE_SCHEMA)
    records_df = dataset.raw_listings(spark, data_dirs["odd"])
    replay.replay_rows(
        records_df,
        "feed_date",
        lambda stream_df: monitoring.start_set_aside(stream_df, table),
    )
    expected_sql = f"""
        WITH {SCRAPES_CTES}
        SELECT seq, if(day IS NULL, 'undated', if(day > feed_date, 'future', 'late')) AS timing
        FROM valid WHERE day IS NULL OR feed_date - day NOT BETWEEN 0 AND 14
    """
    assert_matches_sql(
        table.read().select("seq", "timing"), expected_sql, data_dirs["odd"]
    )


def test_weekly_totals_evict_state_for_expired_days(spark, tmp_path):
    days = ["2021-01-01", "2021-05-18", "2021-06-01"]
    records_df = scrapes(spark, *({"scraping_date": day} for day in days))
    records_df.withColumn("feed_date", F.to_date("scraping_date")).write.parquet(
        str(tmp_path / "in")
    )
    table = Table(spark, str(tmp_path / "totals"), monitoring.WEEKLY_TOTALS_SCHEMA)

    stream_df = spark.readStream.schema(records_df.schema).parquet(str(tmp_path / "in"))
    query = monitoring.start_weekly_totals(stream_df, table)
    query.awaitTermination()
    assert values(table.read(), "scrapes") == [1, 1, 1]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_deduplicates_across_batches_with_same_timestamp(spark, tmp_path):
    inbox = str(tmp_path / "in")
    checkpoint_dir = tmp_path / "progress"
    output_batches = []

    def run_stream(batch_handler):
        stream_df = spark.readStream.schema("id long, key long").parquet(inbox)
        deduplicated_df = state.deduplicate_keep_first(
            stream_df, ["key"], ["id"], ["id"]
        )
        sink.for_each_batch(
            deduplicated_df, batch_handler, str(checkpoint_dir), "update"
        ).awaitTermination()

    def collect_batch(batch_df, _):
        output_batches.append(values(batch_df, "key", "id"))

    def fail_batch(*_):
        raise OSError("crash made up for the test")

    spark.range(6).withColumn("key", F.col("id") % 2).write.parquet(inbox)
    run_stream(collect_batch)
    spark.range(6, 12).withColumn("key", F.col("id") % 3).write.parquet(inbox, "append")
    with pytest.raises(StreamingQueryException):
        run_stream(fail_batch)

    # Copy the first batch's timestamp into the second's offset log entry and clear its checksum.
    first_offsets, second_offsets = (checkpoint_dir / "offsets" / name for name in "01")
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    second_offsets.write_text(
        timestamp_re.sub(
            timestamp_re.search(first_offsets.read_text())[0],
            second_offsets.read_text(),
        )
    )
    second_offsets.with_name(".1.crc").write_bytes(b"")
    run_stream(collect_batch)
    assert output_batches == [[(0, 0), (1, 1)], [(2, 8)]]


def test_deduplicates_across_batches_in_single_run(spark, tmp_path):
    inbox, output_batches = str(tmp_path / "in"), []
    spark.range(0, 12, 1, 3).withColumn("key", F.col("id") % 2).write.parquet(inbox)
    reader = spark.readStream.schema("id long, key long").option(
        "maxFilesPerTrigger", 1
    )
    sink.for_each_batch(
        state.deduplicate_keep_first(reader.parquet(inbox), ["key"], ["id"], ["id"]),
        lambda batch_df, _: output_batches.append(values(batch_df, "key")),
        str(tmp_path / "progress"),
        "update",
    ).awaitTermination()
    assert output_batches == [[0, 1], [], []]


def test_delistings_handle_feed_date_split_across_batches(spark, tmp_path):
    sightings = [
        ("a", 0),
        ("a", 60),
        ("b", 60),
        ("a", 60),
        ("c", 61),
        (None, 121),
        ("b", 121),
    ]
    start_date = date(2021, 1, 1)
    records_df = scrapes(
        spark,
        *({"id": key, "feed_date": start_date + timedelta(n)} for key, n in sightings),
    )
    table = Table(spark, str(tmp_path), events.DELISTINGS_SCHEMA)
    replay.replay_rows(
        records_df, "seq", partial(events.start_delistings, table=table), deliveries=7
    )
    last_seen = start_date + timedelta(60)
    assert values(table.read(), "id", "first_seen", "last_seen", "scrapes") == [
        ("a", start_date, last_seen, 3),
        ("b", last_seen, last_seen, 1),
    ]


def report_delistings(spark, table, inbox, *sightings):
    """Run the delistings job on one batch of (id, epoch day) pairs and return the finished query."""
    sightings_df = make_df(
        spark, "id string, day bigint", [{"id": key, "day": n} for key, n in sightings]
    )
    records_df = sightings_df.select(
        "id", F.date_from_unix_date("day").alias("feed_date")
    )
    records_df.write.parquet(str(inbox), "append")
    stream_df = spark.readStream.schema(records_df.schema).parquet(str(inbox))
    query = events.start_delistings(stream_df, table)
    query.awaitTermination()
    return query


def read_stays(table):
    epoch_day_columns = {
        name: F.unix_date(name) for name in ("first_seen", "last_seen")
    }
    return values(
        table.read().withColumns(epoch_day_columns), "id", *epoch_day_columns, "scrapes"
    )


def test_delistings_save_only_open_periods_for_next_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"), events.DELISTINGS_SCHEMA)
    original_conf = spark.conf.getAll
    sightings = [("a", 0), ("a", 10), ("b", 20), ("a", 90), ("a", 100)]
    query = report_delistings(spark, table, tmp_path / "in", *sightings)

    assert read_stays(table) == [("a", 0, 10, 2), ("b", 20, 20, 1)]
    assert not any(progress["stateOperators"] for progress in query.recentProgress)
    state_table = Table(spark, f"{table.location}/open_stays", events.DELISTINGS_SCHEMA)
    assert read_stays(state_table) == [("a", 90, 100, 2)]
    assert spark.conf.getAll == original_conf


def test_delistings_handle_empty_batches_nulls_duplicates_and_late_records(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "log"), events.DELISTINGS_SCHEMA)
    run_batch = partial(report_delistings, spark, table, tmp_path / "in")
    run_batch(("undated", None), (None, None))
    run_batch(("a", -70), ("a", -70), ("a", -10), ("", -11), ("A", 50), ("a", None))
    run_batch()
    assert read_stays(table) == [("", -11, -11, 1)]

    run_batch(("a", 50), ("A", -10), ("too late", -11), (None, 110))
    assert read_stays(table) == [("", -11, -11, 1)]

    run_batch((None, 111))
    assert read_stays(table) == [
        ("", -11, -11, 1),
        ("A", -10, 50, 2),
        ("a", -70, 50, 4),
    ]


def test_delistings_reject_table_with_checkpoint_from_another_stream(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"), events.DELISTINGS_SCHEMA)
    (tmp_path / "log" / "progress").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="use a new table"):
        report_delistings(spark, table, tmp_path / "in", ("a", 0), ("b", 100))
    assert table.version == 0


def test_job_with_trigger_interval_keeps_running(spark, table, tmp_path):
    inbox = write_feed(tmp_path / "inbox", {"1": [make_feed_line(id="a")]})
    query = loading.start_feed_load(
        stream_feed(spark, inbox), table, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_feed(
            tmp_path / "upload",
            {"2": [make_feed_line(id="a", raw_price="1"), make_feed_line(id="b")]},
        )
        (tmp_path / "upload" / "2").rename(tmp_path / "inbox" / "2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(table.read(), "id", "price") == [("a", 500_000), ("b", 500_000)]
