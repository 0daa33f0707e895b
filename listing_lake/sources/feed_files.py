"""Read JSON Lines feed files in parallel while preserving line order.

A feed file is either a plain file or, if it is too large for one writer, a directory of numbered
part files. A plain file is named by its path relative to the feed directory, such as
``2021/feed.jsonl``. The feed is ordered by file name, then by line.

A directory of part files is named ``file=_<hex-encoded name>``, which is valid on any file system.
A line in a part file may be prefixed with a tag enclosed in two record separators, which is
stripped on read. The tag holds the remainder of a name that is too long for a directory. It also
escapes a leading byte-order mark, which a reader would otherwise drop at the start of a part file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_lake.operators.skew import Lookup
from listing_lake.session import fitting_defaults
from listing_lake.sources.files import Folder

# By default, a file stream silently skips files over a week older than the latest one it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# The underscore prefix ensures the partition value is never empty.
_PIECES_COLUMN, _NAME_PREFIX = "file", "_"
_PIECES_FOLDER_PREFIX = f"{_PIECES_COLUMN}={_NAME_PREFIX}"
_NAME_DIGITS_IN_FOLDER = 180
_TAG_MARK, _BYTE_ORDER_MARK = "\x1e", "\ufeff"

_GLOB_SUFFIX_PATTERN = re.compile(r"[^/]*[*?\[{].*")

# A split is a byte range of a file that one task reads sequentially.
_SPLIT_COLUMNS = ("file_name", "piece", "split_start")
POSITION_COLUMNS = (*_SPLIT_COLUMNS, "row_no")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``line_text`` and position of every line in a UTF-8 file, directory or glob.

    ``feed_date`` is the file's last modification date. Fails if the path does not exist.
    """
    with fitting_defaults(spark):
        text_df = spark.read.text(path, recursiveFileLookup=True)
    return with_row_numbers(_to_feed_lines(text_df, path))


def feed_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a feed's files without opening them."""
    with fitting_defaults(spark):
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20)")
    return str(files_df.agg(F.sum(file_hash)).first()[0])


def stream_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Apply ``with_row_numbers`` to each batch.

    A file, or a directory of part files, must be fully written before it is moved in.
    """
    return _to_feed_lines(
        spark.readStream.options(**ALL_FILES_OPTIONS).text(feed_dir), feed_dir
    )


def with_row_numbers(lines_df: DataFrame) -> DataFrame:
    """Add the ``row_no`` position column. Must be called before any filter or shuffle."""
    return lines_df.withColumn("row_no", F.monotonically_increasing_id())


def feed_sort_key() -> Column:
    """Return a sort key that puts lines in feed order."""
    return F.struct(*POSITION_COLUMNS)


def compute_line_offsets(
    all_lines_df: DataFrame, across_files: bool = False, **aggs: Column
) -> DataFrame:
    """Compute each split's offset (``shift``) from row numbers to line numbers, plus any ``aggs``.

    The running total covers only per-split line counts, so no file goes through a single task.
    """
    window = Window.partitionBy([] if across_files else ["file_name"]).orderBy(
        *_SPLIT_COLUMNS
    )
    lines_before = F.sum("lines").over(window) - F.col("lines")
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    return (
        all_lines_df.groupBy(*_SPLIT_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.min("row_no").alias("first_row_no"),
            *agg_exprs,
        )
        .select(
            *_SPLIT_COLUMNS,
            (lines_before + 1 - F.col("first_row_no")).alias("shift"),
            *aggs,
        )
    )


def with_line_numbers(
    subset_df: DataFrame,
    all_lines_df: DataFrame,
    across_files: bool = False,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file, or the feed if ``across_files``.

    Both DataFrames must come from the same cached or checkpointed read. To avoid an extra scan,
    pass a precomputed ``compute_line_offsets`` result for all lines as ``shifts``.
    """
    if shifts is None:
        shifts = compute_line_offsets(all_lines_df, across_files)
    joined_df = Lookup(shifts, _SPLIT_COLUMNS).join_to(subset_df)
    helper_cols = [name for name in shifts.columns if name not in _SPLIT_COLUMNS]
    return joined_df.withColumn("line_no", F.col("row_no") + F.col("shift")).drop(
        *helper_cols
    )


def restore_feed(
    archive_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Restore archived lines (``file_name``, ``line_id``, ``line_text``) to a new directory."""
    hex_name = F.hex("file_name")
    text = F.col("line_text")
    hex_suffix = F.substr(hex_name, F.lit(_NAME_DIGITS_IN_FOLDER + 1))
    is_long_name = 2 * F.octet_length("file_name") > _NAME_DIGITS_IN_FOLDER
    digest = F.when(is_long_name, F.sha2("file_name", 256))
    portable_name = F.concat_ws(
        "-", F.substring(hex_name, 1, _NAME_DIGITS_IN_FOLDER), digest
    )
    needs_tag = (
        is_long_name | text.startswith(_BYTE_ORDER_MARK) | text.startswith(_TAG_MARK)
    )
    tagged_text = F.when(
        needs_tag, F.concat_ws(_TAG_MARK, F.lit(""), hex_suffix, text)
    ).otherwise(text)
    partition_cols = [*partition_by, _PIECES_COLUMN]
    (
        archive_df.repartitionByRange("file_name", "line_id")
        .withColumn(_PIECES_COLUMN, F.concat(F.lit(_NAME_PREFIX), portable_name))
        .sortWithinPartitions(*partition_cols, "line_id")
        .select(*partition_cols, tagged_text)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(output_dir)
    )


def _to_feed_lines(text_df: DataFrame, feed_path: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    folder = F.col("folder")
    root = Folder(
        text_df.sparkSession, _GLOB_SUFFIX_PATTERN.sub("", feed_path) or "."
    ).url_stem()
    relative_path = F.substr(path, F.instr(path, root) + len(root))
    plain_name = _unescape(F.when(path.contains(root), relative_path).otherwise(name))

    is_part_file = folder.startswith(_PIECES_FOLDER_PREFIX)
    tag_fields = F.when(
        F.col("value").startswith(_TAG_MARK) & is_part_file,
        F.split("value", _TAG_MARK, 3),
    )
    hex_prefix = F.substring_index(
        F.substr(folder, F.lit(len(_PIECES_FOLDER_PREFIX) + 1)), "-", 1
    )
    restored_name = F.unhex(F.concat_ws("", hex_prefix, F.get(tag_fields, 1))).cast(
        "string"
    )
    part_number = F.substring_index(F.substring_index(name, "-", 2), "-", -1).try_cast(
        "bigint"
    )
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return text_df.select("value", "_metadata", parent_dir.alias("folder")).select(
        F.when(is_part_file, restored_name).otherwise(plain_name).alias("file_name"),
        F.when(is_part_file, part_number).otherwise(0).alias("piece"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.to_date("_metadata.file_modification_time").alias("feed_date"),
        F.coalesce(F.get(tag_fields, 2), "value").alias("line_text"),
    )


def _unescape(name: Column) -> Column:
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
