"""Tests for WARC format interoperability and lossless round trips."""

import gzip
import random
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from listing_lake.llm import queries, warc
from listing_lake.operators import skew
from tests.builders import values
from tests.llm import brute_force, texts

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive(spark, path, pages, min_bytes=0, **options):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    conflicting_df = pages_df.selectExpr("*", "1 AS payload", "2 AS sha1", "3 AS date")
    captures_df = warc.captures(
        conflicting_df, datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    )
    warc.write_archives(
        warc.deduplicate_captures(captures_df, min_bytes), str(path), **options
    )
    return warc.resolve_revisits(warc.read_archives(spark, str(path)))


def make_warc_record(page_id, block):
    header = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Page-ID: {page_id}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_gzip_members(archive_dir):
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_writes_one_gzip_member_per_record_and_links_revisits_to_responses(
    spark, tmp_path
):
    pages = [
        (1, "http://a.example/x y\r\nForged: 1", "é"),
        (2, "http://b.example", "é"),
    ]
    archive(spark, tmp_path / "out", pages)
    records = [
        member.split(b"\r\n\r\n", 1)
        for member in sorted(read_gzip_members(tmp_path / "out"))
    ]
    response, revisit = (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        for header, _ in records
    )
    for fields, (header, body) in zip((response, revisit), records, strict=True):
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        )
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert ["é".encode() in body for _, body in records] == [True, False]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"] == "http://b.example"
        and "Forged" not in revisit
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_round_trip_preserves_payloads(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    # The first payload's size takes four bytes to encode; the second mimics a WARC record.
    bodies = [
        "x" * 2**24,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        *texts.EDGE_CASE_TEXTS * 3,
    ]
    pages = [(n, None, body) for n, body in enumerate(bodies)]
    result_df = archive(spark, tmp_path / "out", pages, per_archive=2)
    expected = brute_force.archive_records(list(enumerate(bodies)))
    assert values(
        result_df, "page_id", "payload", "digest", "record_type", "refers_to"
    ) == [
        (n, (bodies[n] or "").encode(), f"sha1:{digest}", *rest)
        for n, _, digest, *rest in expected
    ]


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    ids_and_bodies = [
        (1, "ab"),
        (2, "ab"),
        (3, "abc"),
        (4, "abc"),
        (4, "abc"),
        (None, "abc"),
    ]
    pages = [(page_id, "u", body) for page_id, body in ids_and_bodies]
    result_df = archive(spark, tmp_path / "out", pages, min_bytes=3)
    expected = [(0, 4), (1, 0), (2, 0), (3, 4), (4, 0), (4, 0)]
    assert values(result_df.fillna(0), "page_id", "refers_to") == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archive(spark, tmp_path / "out", []).count() == 0


def test_merge_deduplicates_payloads_across_crawls(spark, tmp_path):
    archive(spark, tmp_path / "crawl-1", [(1, "u", "same"), (2, "u", "same")])
    archive(spark, tmp_path / "crawl-2", [(3, "u", "same"), (4, "u", "other")])
    warc.merge_archives(spark, f"{tmp_path}/crawl-*", f"{tmp_path}/merged")
    merged_df = warc.read_archives(spark, f"{tmp_path}/merged")
    assert dict(values(merged_df, "page_id", "payload")) == {
        1: None,
        2: None,
        3: b"same",
        4: b"other",
    }


def test_truncated_archive_raises(spark, tmp_path):
    # Synthetic truncated record.
    (tmp_path / "a.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(PySparkException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("content", "message"),
    # Intentionally corrupted archives.
    [
        (gzip.compress(make_warc_record(1, b"page")[:-5]), "cut off"),
        (
            gzip.compress(make_warc_record(1, b"page").replace(b"page", b"pages")),
            "exceeds its length",
        ),
        (gzip.compress(b"<html>"), "no archive record"),
        (gzip.compress(make_warc_record(1, b"page"))[:-12], "FAILED_READ_FILE"),
    ],
    ids=["block", "length", "header", "gzip"],
)
def test_corrupt_compressed_archive_raises(spark, tmp_path, content, message):
    (tmp_path / "a.warc.gz").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(make_warc_record(2, b"")))
    with pytest.raises(Exception, match=message):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reading_in_small_batches_preserves_binary_blocks(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(8)
    parts = [b"\r", b"\n", b"\r\n", b"\r\n", b"\xff", b"\0"]
    sizes = [*rng.choices(range(8), k=600), *[150_000] * 12]
    blocks = [b"".join(rng.choices(parts, k=size)) for size in sizes]
    blocks += [b"", b"\r\n", b"\r\n\r\n"]
    records = [make_warc_record(*id_and_block) for id_and_block in enumerate(blocks)]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[0::3]))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[1::3]), 1))
    (tmp_path / "plain.warc").write_bytes(b"".join(records[2::3]))
    result_df = warc.read_archives(spark, str(tmp_path))
    assert values(result_df, "page_id", "payload") == list(enumerate(blocks))


def test_archived_pages_query_matches_brute_force(spark, data_dirs):
    pages = texts.read_table_columns(data_dirs["medium"], "pages")
    expected = brute_force.archive_records(
        list(zip(pages["page_id"], pages["html"], strict=True))
    )
    assert (
        values(queries.archived_pages(spark, data_dirs["medium"]), *COLUMNS) == expected
    )
