"""End-to-end tests for every CLI command."""

import csv
import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from listing_lake.cli import main
from listing_lake.sources import dataset
from tests.builders import make_feed_line, listings, offers, values, write_feed


@pytest.fixture
def run(table, capsys):
    """Run a command on the table, check its exit status, and return stdout (stderr on failure)."""

    def run_command(*args, status=0):
        assert main([*args, "--table", table.location]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_refresh_report_and_sql(run, feed):
    assert "no table" in run("report", status=1)

    result = json.loads(run("refresh", "--feed", feed, "--types", "loft", "house"))
    assert list(result["stats"]["property_type_stats"]) == ["house", "loft"]
    assert json.loads(run("report")) == result["stats"]
    assert "Aarau" in run("sql", "SELECT min(municipality) FROM property_data")
    assert "no_price" in run("sql", "SELECT reject_reason FROM quarantine")
    assert feed in run("sql", "SELECT feed_path FROM refreshes")


def test_failed_refresh_reports_reason(run, feed):
    assert "2 of 6 lines" in run(
        "refresh", "--feed", feed, "--max-rejected", "0.1", status=1
    )
    with pytest.raises(SystemExit):
        run("refresh", "--feed", feed, "--max-rejected", "10")


def test_load_ingests_each_file_once_regardless_of_mtime(run, feed, table):
    run("load", "--feed", feed)
    write_feed(Path(feed), {"3.jsonl": [make_feed_line(id="d"), ""]})
    os.utime(Path(feed) / "3.jsonl", (1, 1))
    run("load", "--feed", feed)
    assert values(table.reopened().read(), "id") == ["a", "b", "c", "d"]
    assert "|3 " in run("sql", "SELECT count(*) FROM quarantine")


def test_insert_upsert_filter_and_compact(spark, run, table, tmp_path):
    first_append = table.append(listings(spark, {"id": "a"}))
    input_path = str(tmp_path / "offered")
    offers(spark, {"property_type": "loft"}, {"id": "b"}, {"id": None}).write.parquet(
        input_path
    )

    assert json.loads(run("insert", input_path)) == {"loadable_rows": 2, "inserted": 1}
    assert first_append.path in run("compact").splitlines()
    assert json.loads(run("upsert", input_path)) == {"inserted": 0, "updated": 1}
    assert json.loads(run("filter")) == {"filtered_count": 1}
    run("compact", "--by-date")
    assert values(table.reopened().read(), "id") == ["b"]


def test_insert_fails_and_reports_missing_columns(spark, run, tmp_path):
    offers(spark, {}).drop("price").write.parquet(
        input_path := str(tmp_path / "offered")
    )
    assert "lacks these columns: price" in run("insert", input_path, status=1)


def test_archive_supports_backfills_and_queries(
    spark, run, feed, table, tmp_path, capsys
):
    mtime = datetime(2021, 3, 4, 12).timestamp()
    for file in Path(feed).iterdir():
        os.utime(file, (mtime, mtime))
    archive_args = ["archive", "--feed", feed, data_dir := str(tmp_path / "archive")]
    assert [main(archive_args), main(archive_args)] == [0, 0]
    assert values(dataset.feed_lines(spark, data_dir), "line_id") == [1, 2, 3, 4, 5, 6]
    assert values(dataset.raw_listings(spark, data_dir), "seq", "feed_date") == [
        (seq, date(2021, 3, 4)) for seq in (1, 3, 4, 5, 6)
    ]
    assert (
        main(["run", "stats_by_type", data_dir]) == 0
        and "loft" in capsys.readouterr().out
    )
    assert main(["run", "append_scrapes", data_dir]) == 0

    table.append(
        listings(spark, {"id": "stale"}, {"id": "c", "scraping_date": "2020-01-01"})
    )
    run("backfill", data_dir, "2021-02-01", "2021-02-17")
    assert values(table.reopened().read(), "id") == ["a", "b", "c"]


def test_feed_dates_are_non_decreasing(spark, tmp_path):
    feed_dir = tmp_path / "inbox"
    data_dir = str(tmp_path / "archive")
    for day, line in (
        (20, make_feed_line()),
        (25, "no record"),
        (10, make_feed_line()),
        (21, make_feed_line()),
    ):
        write_feed(feed_dir, {str(day): [line]})
        mtime = datetime(2021, 3, day, 12).timestamp()
        os.utime(feed_dir / str(day), (mtime, mtime))
        assert main(["archive", "--feed", str(feed_dir), data_dir]) == 0
    rows = values(dataset.raw_listings(spark, data_dir), "seq", "feed_date")
    assert [feed_date.day for _, feed_date in rows] == [20, 20, 21]


def test_archive_rejects_directory_with_unrelated_data(spark, feed, tmp_path, capsys):
    listings(spark, {}).write.parquet(str(tmp_path / "stored_listings.parquet"))
    assert main(["archive", "--feed", feed, str(tmp_path)]) == 1
    assert "did not write" in capsys.readouterr().err


def test_watch_processes_newly_archived_batches(spark, tmp_path, capsys):
    feed_dir = tmp_path / "inbox"
    data_dir = str(tmp_path / "archive")
    batches = [
        [make_feed_line(id=key) for key in "abcde"],
        [make_feed_line(raw_price="200 000")],
    ]
    for batch_id, lines in enumerate(batches):
        assert (
            main(
                [
                    "archive",
                    "--feed",
                    write_feed(feed_dir, {str(batch_id): lines}),
                    data_dir,
                ]
            )
            == 0
        )
        for watch in ("price-changes", "bargains"):
            output_path = str(tmp_path / f"{watch}-{batch_id}")
            assert main(["watch", watch, data_dir, "--output", output_path]) == 0
            assert values(spark.read.parquet(output_path), "id") == ["a"] * batch_id
    assert main(["watch", "price-changes", data_dir, "--show-only"]) == 0
    assert "200000" in capsys.readouterr().out


def test_csv_export_round_trips_special_characters(spark, run, table, tmp_path):
    names = [' the "Bay", east ', "two\nlines", "back\\slash"]
    table.append(listings(spark, *({"municipality": name} for name in names)))
    run(
        "sql",
        "FROM property_data",
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
    )
    exported = []
    for file in (tmp_path / "out").glob("*.csv"):
        with file.open(newline="") as csv_file:
            exported += [row["municipality"] for row in csv.DictReader(csv_file)]
    assert sorted(exported) == sorted(names)


def test_lists_and_runs_queries(spark, data_dirs, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "filter_breakdown: How many" in capsys.readouterr().out

    run_args = [
        "run",
        "filter_breakdown",
        data_dirs["small"],
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(run_args) == 0
    assert sum(values(spark.read.parquet(run_args[-1]), "share")) == pytest.approx(1)
    assert main(run_args) == 1 and "already exists" in capsys.readouterr().err
