"""Read and write WARC 1.1 archives, storing duplicate payloads as revisit records.

Deduplication shuffles only the headers. Each record is a separate gzip member, as WARC tools
expect, and Spark's commit protocol prevents retried tasks from leaving partial archives.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.batches import SLICE_BYTES, map_batches
from listing_lake.operators.skew import Lookup
from listing_lake.sources.files import Folder

RECORDS_PER_ARCHIVE = 50_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps column names to WARC header fields. WARC-Page-ID is a custom extension.
_WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 1


def captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages to captures with ``page_id``, ``url``, ``date`` and an HTML ``payload``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Line
    breaks, tabs and spaces in URLs are percent-encoded to prevent header injection.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return pages.select(
        "page_id",
        url.alias("url"),
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )


def deduplicate_captures(captures_df: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Deduplicate payloads, returning one WARC record per capture with regenerated headers.

    Among identical payloads of at least ``min_bytes``, the capture with the highest ``page_id``
    becomes the response and the rest become revisits with no payload. Null ids sort lowest; URL and
    date break ties. Identical captures produce repeated records. Extra columns are dropped.
    """
    hashed_df = captures_df.select(
        "page_id", "url", "date", "payload", F.sha1("payload").alias("sha1")
    )
    capture_key = F.struct("page_id", "url", "date")
    originals = (
        hashed_df.filter(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(F.max(capture_key).alias("latest"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
        .select("sha1", "latest.*")
        .select(
            "sha1",
            _record_id().alias("original_id"),
            F.col("url").alias("original_url"),
            F.col("date").alias("original_date"),
        )
    )
    records = Lookup(originals, ["sha1"]).join_to(hashed_df, "left")
    is_revisit = F.coalesce(F.col("original_id") != F.col("record_id"), F.lit(False))
    return records.withColumn("record_id", _record_id()).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        *("record_id", "date", "url", "page_id"),
        F.concat(F.lit("sha1:"), hex_to_base32(F.col("sha1"))).alias("digest"),
        *(
            F.when(is_revisit, F.col(name)).alias(name)
            for name in originals.columns[1:]
        ),
        F.length("payload").alias("payload_bytes"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def write_archives(
    records: DataFrame, path: str, per_archive: int = RECORDS_PER_ARCHIVE
) -> None:
    """Write ``deduplicate_captures`` output as ``*.warc.gz`` files. ``path`` must not exist."""

    @F.arrow_udf("binary")
    def compress(serialized: pa.Array) -> pa.Array:
        return pa.array(
            map(_gzip_without_trailing_zero, serialized.to_pylist()), pa.binary()
        )

    # The text writer copies bytes unchanged, and the NUL line separator restores the trailing zero.
    gzip_members = records.select(compress(_serialize_record()).cast("string"))
    writer = gzip_members.write.option("maxRecordsPerFile", per_archive)
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a folder's ``*.warc`` and ``*.warc.gz`` files.

    The columns match ``deduplicate_captures``, but a revisit's ``payload_bytes`` is null until it
    is resolved. Compressed archives are streamed and can be any size; uncompressed archives are
    loaded fully into task memory. A corrupt archive fails the job.
    """
    header_columns = [(name, pa.string()) for name in _WARC_HEADER_FIELDS]
    arrow_schema = pa.schema(
        [*header_columns, ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for fields, block in _iter_records(batches):
            row = {
                name: fields.get(field.lower())
                for name, field in _WARC_HEADER_FIELDS.items()
            }
            if row["record_type"] == "response":
                payload = (
                    block.partition(_BLANK_LINE)[2] if block[:5] == b"HTTP/" else block
                )
                row["payload_bytes"] = len(payload)
                row["payload"] = payload if with_payloads else None
            rows.append(row)
            batch_bytes += len(block) + sum(map(len, fields.values()))
            if batch_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = (
        "".join(f"{name} string, " for name in _WARC_HEADER_FIELDS)
        + "payload_bytes long, payload binary"
    )
    return (
        map_batches(_read_chunks(spark, path), parse_batches, schema)
        .filter(F.col("record_type").isin("response", "revisit"))
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload and size from the response with the same digest.

    ``refers_to`` is the matching response's ``page_id`` (the highest if several match) and is null
    for responses. These columns stay null for unmatched revisits.
    """
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload"
    )
    original = F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload")
    revisit_digests = Lookup(revisits.select("digest").distinct(), ["digest"])
    originals = revisit_digests.join_to(responses, "left_semi").groupBy("digest")
    originals = originals.agg(F.max(original).alias("original")).select(
        "digest", "original.*"
    )
    resolved_df = Lookup(originals, ["digest"]).join_to(revisits, "left")
    return responses.unionByName(resolved_df, allowMissingColumns=True)


def merge_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> None:
    """Merge the archives in folders matching the ``source`` glob, deduplicating their payloads.

    A revisit with no matching response raises an error, since its page would be lost.
    """
    records = resolve_revisits(read_archives(spark, source))
    missing_response_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response for revisit"), "record_id")
    )
    validated_df = records.withColumn(
        "payload", F.coalesce("payload", missing_response_error)
    )
    write_archives(deduplicate_captures(validated_df, min_bytes), target)


def hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 encoding used in WARC files."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id() -> Column:
    """Derive a deterministic UUID from the capture so that task retries write the same id."""
    hex_digest = F.sha1(F.concat_ws(" ", "page_id", "url", "date", "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).+"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _serialize_record() -> Column:
    """Serialize a record as its WARC header, HTTP header, payload and trailing blank line."""
    http_header = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        F.format_string(f"Content-Length: %d{_CRLF * 2}", "payload_bytes"),
    )
    payload = F.coalesce("payload", F.lit(b""))
    warc_header = F.concat_ws(
        _CRLF,
        F.lit("WARC/1.1"),
        *(
            F.concat(F.lit(f"{field}: "), name)
            for name, field in _WARC_HEADER_FIELDS.items()
        ),
        F.when(F.col("record_type") == "revisit", f"WARC-Profile: {_REVISIT_PROFILE}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.format_string(
            f"Content-Length: %d{_CRLF * 2}", F.length(http_header) + F.length(payload)
        ),
    )
    return F.concat(
        F.concat(warc_header, http_header).cast("binary"), payload, F.lit(_BLANK_LINE)
    )


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended first so that the stripped byte is always zero.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``archive`` in a single task as ordered ``data`` chunks, split on blank lines.

    The text reader streams gzip files and never splits them across tasks. It would split
    uncompressed files mid-record, so those are read as a single binary chunk.
    """
    archive_id = F.xxhash64("_metadata.file_path").alias("archive")
    compressed_df = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks_df = compressed_df.select(
        archive_id, F.col("value").cast("binary").alias("data")
    )
    return chunks_df.union(uncompressed_df.select(archive_id, "content"))


def _iter_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, archive_rows in groupby(rows, itemgetter(0)):
        yield from _parse_archive(
            chunk for _, data in archive_rows for chunk in data.split(_BLANK_LINE)
        )


def _parse_archive(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse the records of one archive from chunks delimited by blank lines."""
    truncated_fields = None
    for header in chunks:
        truncated_fields = None
        if not header.strip():
            continue
        fields = _parse_header_fields(header)
        length = int(fields["content-length"])
        block = bytearray()
        while len(block) < length and (chunk := next(chunks, None)) is not None:
            block += chunk + _BLANK_LINE
        if block[length:].strip():
            raise ValueError(
                f"the record {fields.get('warc-record-id')} exceeds its length"
            )
        # If a block ends in a line break, part of the record terminator falls in the next chunk.
        if len(block) < length + len(_BLANK_LINE):
            truncated_fields = fields
        if len(block) >= length:
            yield fields, bytes(block[:length])
    if truncated_fields:
        raise ValueError(
            f"the record {truncated_fields.get('warc-record-id')} is cut off"
        )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    version, *lines = header.lstrip().decode(errors="replace").split(_CRLF)
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    if not version.startswith("WARC/") or "content-length" not in fields:
        raise ValueError(f"no archive record starts with {version[:40]!r}")
    return fields
