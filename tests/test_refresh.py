"""Tests for the full refresh and its report."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from listing_lake import FilterSettings, RefreshLimits, RefreshRefusedError, run_refresh
from listing_lake.operators.report import build_report, report_as_dict
from listing_lake.plans import ingest, refresh
from listing_lake.schema import LISTING_SCHEMA
from listing_lake.sources.table import Table
from tests.builders import make_feed_line, listings, values, write_feed


def test_refresh_overwrites_table_and_returns_report(spark, feed, table):
    table.append(listings(spark, {"id": "old"}))
    result = run_refresh(spark, feed, table.location).as_dict()

    assert values(table.reopened().read(), "id", "price") == [
        ("a", 500_000),
        ("b", 500_000),
    ]
    assert (result["total_records"], result["filtered_count"]) == (4, 2)
    assert result["elapsed_seconds"] > 0
    assert result["stats"]["top_municipalities"]["Aarau"] == {
        "count": 1,
        "avg_price_per_sqm": 5000,
        "date_range": "2021-02-17 to 2021-02-17",
    }


def test_reload_does_not_duplicate_rows_or_rejects(feed, table):
    assert [refresh.load_unfiltered(feed, table) for _ in range(2)] == [4, 4]
    assert values(table.read(), "id") == ["a", "b", "c"]
    assert values(
        ingest.get_quarantine_table(table).read(),
        "file_name",
        "line_no",
        "reject_reason",
    ) == [
        ("1.jsonl", 2, "malformed_json"),
        ("1.jsonl", 3, "no_price"),
    ]


def test_split_feed_routes_each_line_to_exactly_one_table(spark, feed, tmp_path):
    valid_table = Table(spark, str(tmp_path / "valid"), LISTING_SCHEMA)
    quarantine_table = ingest.get_quarantine_table(valid_table)
    for _ in range(2):
        ingest.split_feed(feed, valid_table, quarantine_table)
    assert (values(valid_table.read(), "id"), quarantine_table.read().count()) == (
        ["a", "a", "b", "c"],
        2,
    )


def test_missing_feed_raises_and_leaves_table_unchanged(spark, table, tmp_path):
    table.append(listings(spark, {"id": "old"}))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_refresh(spark, str(tmp_path / "nowhere"), table.location)
    assert values(table.reopened().read(), "id") == ["old"]


def test_table_and_report_are_empty_when_all_rows_are_filtered_out(spark, feed, table):
    table.append(listings(spark, {"id": "old"}))
    result = run_refresh(spark, feed, table.location, FilterSettings(min_date="2030"))
    assert table.reopened().read().isEmpty()
    assert result.as_dict()["stats"] == {
        "total_records": 0,
        "property_type_stats": {},
        "top_municipalities": {},
    }


@pytest.mark.parametrize(
    ("limits", "message"),
    [
        (RefreshLimits(max_rejected_share=0.33), "2 of 6 lines were rejected"),
        (RefreshLimits(max_lost_share=0.49), "shrink from 4 to 2"),
    ],
)
def test_refresh_exceeding_limits_leaves_table_unchanged(
    spark, feed, table, limits, message
):
    table.append(listings(spark, *[{}] * 4))
    with pytest.raises(RefreshRefusedError, match=message):
        run_refresh(spark, feed, table.location, limits=limits)
    assert table.reopened().read().count() == 4

    relaxed_limits = RefreshLimits(max_rejected_share=0.34, max_lost_share=0.5)
    assert (
        run_refresh(spark, feed, table.location, limits=relaxed_limits).filtered_count
        == 2
    )


def test_history_lists_only_published_refreshes(spark, feed, table):
    run_refresh(spark, feed, table.location)
    refresh.stage_refresh(feed, table.reopened())
    run_refresh(
        spark, feed, table.location, FilterSettings(valid_property_types=["loft"])
    )
    history_df = (
        refresh.get_refresh_history(table)
        .dropna()
        .orderBy("published_at")
        .drop("published_at")
    )
    assert list(map(tuple, history_df.collect())) == [(feed, 2, 4, 2), (feed, 2, 4, 1)]


def local_path(url):
    return Path(url.removeprefix("file:"))


# Synthetic edge cases: a duplicate line, a null id, a null field, a blank line and truncated JSON.
EDGE_CASE_LINES = [
    make_feed_line(),
    make_feed_line(),
    make_feed_line(id=None),
    make_feed_line(id="b", municipality=None),
    "",
    '{"id": ',
]


@pytest.mark.parametrize(
    ("lines", "ids", "rejected"),
    [(EDGE_CASE_LINES, ["a"], [3, 4, 5, 6]), ([""], [], [1]), ([], [], [])],
)
def test_restart_publishes_staged_refresh_without_reparsing(
    spark, table, tmp_path, monkeypatch, lines, ids, rejected
):
    feed = write_feed(tmp_path / "feed", {"1.jsonl": lines})
    table.append(listings(spark, {"id": "old"}))
    refresh.stage_refresh(feed, table)
    assert values(table.reopened().read(), "id") == ["old"]
    assert (
        table.unused_folders()
        == ingest.get_quarantine_table(table).unused_folders()
        == []
    )

    monkeypatch.setattr(
        refresh, "triage", lambda _: pytest.fail("the feed was parsed again")
    )
    run_refresh(spark, feed, table.location)
    assert values(table.reopened().read(), "id") == ids
    assert values(ingest.get_quarantine_table(table).read(), "line_no") == rejected
    count_columns = ("rejected_lines", "total_records", "filtered_count")
    expected = (len(rejected), len(lines) - len(rejected), len(ids))
    assert values(refresh.get_refresh_history(table), *count_columns) == [expected]


@pytest.mark.parametrize(
    ("change", "ids"), [("added", "abc"), ("removed", "a"), ("edited", "ac")]
)
def test_restart_rereads_changed_feed(spark, table, tmp_path, change, ids):
    feed_dir = tmp_path / "feed"
    feed = write_feed(
        feed_dir, {"1": [make_feed_line(id="a")], "2": [make_feed_line(id="b")]}
    )
    os.utime(feed_dir / "2", (1000, 1000))
    refresh.stage_refresh(feed, table)
    if change == "removed":
        (feed_dir / "2").unlink()
    else:
        write_feed(
            feed_dir / "later" if change == "added" else feed_dir,
            {"2": [make_feed_line(id="c")]},
        )
    refresh.stage_refresh(feed, table.reopened()).publish()
    assert values(table.reopened().read(), "id") == list(ids)


@pytest.mark.parametrize(
    "event", ["published", "refused", "loaded", "file lost", "folder lost"]
)
def test_stale_or_incomplete_staged_data_is_not_reused(spark, feed, table, event):
    first_attempt = refresh.stage_refresh(feed, table)
    if event == "published":
        first_attempt.publish()
    elif event == "refused":
        with pytest.raises(RefreshRefusedError):
            first_attempt.check(RefreshLimits(max_rejected_share=0))
    elif event == "loaded":
        table.append(listings(spark, {"id": "other"}))
    elif event == "file lost":
        next(local_path(first_attempt.listings.path).glob("part-*")).unlink()
    else:
        shutil.rmtree(local_path(first_attempt.rejects.path))

    second_attempt = refresh.stage_refresh(feed, table.reopened())
    second_attempt.publish()
    assert second_attempt.listings.path != first_attempt.listings.path
    assert values(table.reopened().read(), "id") == ["a", "b"]
    assert values(ingest.get_quarantine_table(table).read(), "line_no") == [2, 3]


def test_refresh_per_file_keeps_only_rows_from_last_file(feed, table):
    refresh.refresh_per_file(feed, table)
    run_log_df = refresh.get_run_log_table(table).read()
    assert values(run_log_df, *run_log_df.columns) == [
        ("1.jsonl", 4, 2, 2, 1),
        ("2.jsonl", 2, 2, 2, 1),
    ]
    assert values(table.read(), "id") == ["b"]


def test_run_log_keeps_latest_entry_per_file(feed, table, tmp_path):
    refresh.refresh_per_file(feed, table)
    next_feed = write_feed(tmp_path / "next", {"2.jsonl": [""], "3.jsonl": [""]})
    refresh.refresh_per_file(next_feed, table)
    runs = values(refresh.get_run_log_table(table).read(), "file_name", "lines_read")
    assert runs == [("1.jsonl", 4), ("2.jsonl", 1), ("3.jsonl", 1)]


def test_report_sorts_groups_by_count_descending_then_name(spark):
    apartments = [{"municipality": name} for name in "lkjihgfedcba"]
    lofts = [{"municipality": "z", "property_type": "loft"}] * 13
    report = report_as_dict(build_report(listings(spark, *apartments, *lofts)))
    assert list(report["property_type_stats"]) == ["loft", "apartment"]
    assert "".join(report["top_municipalities"]) == "zabcdefghi"
