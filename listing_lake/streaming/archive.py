"""Streaming job that archives feed files to a data directory for queries and downstream streams.

Each micro-batch adds one partition, ``batch=<batch_id>``, to each table. The partition is written
to a hidden staging directory and then renamed, so readers never see a partial write and a batch
retried after a failure skips the partitions it has already committed.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listing_lake.operators.conversion import get_first_valid_scrapes
from listing_lake.operators.decoding import parse_records
from listing_lake.operators.keys import filter_new_ids
from listing_lake.schema import RAW_SCHEMA, SCRAPED_FIELDS
from listing_lake.sources import dataset
from listing_lake.sources.feed_files import with_line_numbers, with_row_numbers
from listing_lake.sources.files import Folder
from listing_lake.streaming.sink import for_each_batch
from listing_lake.workspace import cached

_TABLES = ("feed_lines", "raw_listings", "stored_listings")
# Each batch reserves its own range of positions, so it does not need earlier batches' row counts.
_POSITIONS_PER_BATCH = 2**42


def start_archive(
    lines: DataFrame, data_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start appending ``stream_feed`` lines, their parsed records and new listings to ``data_dir``.

    A line's global position in the feed is used as its ``line_id`` and its record's ``seq``.
    ``feed_date`` is the file's modification date, capped at today and never earlier than the latest
    date in previous batches, because downstream streams rely on records being in date order.
    """
    spark = lines.sparkSession
    lines_dir, raw_dir, listings_dir = _get_owned_table_folders(Folder(spark, data_dir))

    def read_raw_batch(batch_id: int) -> DataFrame:
        return spark.read.schema(RAW_SCHEMA).parquet(
            f"{raw_dir.url}/{_batch_folder(batch_id)}"
        )

    def get_max_feed_date_before(batch_id: int) -> date | None:
        max_dates = (
            read_raw_batch(n).agg(F.max("feed_date")).first()[0]
            for n in reversed(range(batch_id))
        )
        return next(filter(None, max_dates), None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        position = F.col("line_no") + batch_id * _POSITIONS_PER_BATCH
        feed_date = F.greatest(
            F.least("feed_date", F.current_date()),
            F.lit(get_max_feed_date_before(batch_id)),
        )
        with cached(with_row_numbers(batch_df)) as input_df:
            numbered_df = with_line_numbers(input_df, input_df, across_files=True)
            sequenced_df = numbered_df.withColumns(
                {"line_id": position, "seq": position, "feed_date": feed_date}
            )
            _write_batch_if_absent(
                lines_dir,
                batch_id,
                sequenced_df.select("line_id", "file_name", "line_text"),
            )
            parsed_df = parse_records(sequenced_df).select(
                "seq", *SCRAPED_FIELDS, "feed_date"
            )
            _write_batch_if_absent(raw_dir, batch_id, parsed_df)
        first_scrapes_df = get_first_valid_scrapes(read_raw_batch(batch_id))
        existing_df = dataset.stored_listings(spark, data_dir)
        _write_batch_if_absent(
            listings_dir, batch_id, filter_new_ids(first_scrapes_df, existing_df)
        )

    return for_each_batch(
        lines, process_batch, f"{data_dir}/progress", interval=interval
    )


def _get_owned_table_folders(root_dir: Folder) -> list[Folder]:
    """Return the three table directories, creating them if needed.

    Reject tables that this job did not write, since their row positions would collide with its own.
    """
    table_names = list(map(dataset.table_name, _TABLES))
    if not root_dir.has("progress") and any(map(root_dir.has, table_names)):
        raise FileExistsError(
            f"{root_dir.url} holds tables that this job did not write"
        )
    root_dir.make("progress")
    return list(map(root_dir.make, table_names))


def _write_batch_if_absent(table: Folder, batch_id: int, df: DataFrame) -> None:
    if not table.has(_batch_folder(batch_id)):
        staging_name = f"_{uuid.uuid4().hex}"
        df.write.parquet(f"{table.url}/{staging_name}")
        table.rename(staging_name, _batch_folder(batch_id))


def _batch_folder(batch_id: int) -> str:
    return f"{dataset.BATCH_COLUMN}={batch_id}"
