"""Command-line interface. Results go to stdout; progress and errors go to stderr."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from listing_lake import settings
from listing_lake.operators.constraints import ConstraintError
from listing_lake.operators.report import build_report, report_as_dict
from listing_lake.plans import loads, maintenance
from listing_lake.plans.ingest import get_quarantine_table
from listing_lake.plans.refresh import (
    RefreshRefusedError,
    get_refresh_history,
    run_refresh,
)
from listing_lake.queries import all_queries
from listing_lake.session import session_builder
from listing_lake.sources import dataset
from listing_lake.sources.feed_files import stream_feed
from listing_lake.sources.journal import ConcurrentWriteError
from listing_lake.sources.listing_table import ListingTable
from listing_lake.sources.table import Table
from listing_lake.streaming.archive import start_archive
from listing_lake.streaming.events import price_benchmarks
from listing_lake.streaming.loading import start_feed_load
from listing_lake.streaming.watches import STREAM_MONITORS

Arguments = argparse.Namespace

# Errors with actionable messages that a stack trace would only obscure.
_HANDLED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    ConstraintError,
    FileExistsError,
    FileNotFoundError,
    RefreshRefusedError,
)
_OUTPUT_OPTIONS = {
    "parquet": {},
    "json": {},
    # Escape quotes by doubling, as other tools expect. Keep whitespace, which is significant in ids.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listing_lake").setLevel(logging.INFO)
    try:
        args.command(args)
    except _HANDLED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(args: Arguments) -> None:
    """Rebuild the table from feed files, and print the run's counts and statistics."""
    limits = settings.RefreshLimits(args.max_rejected, args.max_lost)
    result = run_refresh(
        _spark(), args.feed, args.table, _build_filter_settings(args), limits
    )
    _print_json(result.as_dict())


def _load(args: Arguments) -> None:
    """Insert new listings from feed files that have arrived since the last load."""
    table = ListingTable(_spark(), args.table)
    start_feed_load(
        stream_feed(table.spark, args.feed), table, args.interval
    ).awaitTermination()


def _insert(args: Arguments) -> None:
    """Insert converted rows with new ids, leaving existing listings unchanged."""
    table = ListingTable(_spark(), args.table)
    loadable_count, inserted = loads.insert_new(
        table, _read_source_rows(args), args.order
    )
    _print_json({"loadable_rows": loadable_count, "inserted": inserted.count})


def _upsert(args: Arguments) -> None:
    """Upsert converted rows by id: insert new listings and update existing ones."""
    changes_df = loads.upsert(
        ListingTable(_spark(), args.table), _read_source_rows(args), args.order
    )
    _print_json(
        {"inserted": 0, "updated": 0}
        | dict(changes_df.groupBy("action").count().collect())
    )


def _backfill(args: Arguments) -> None:
    """Backfill a range of scraping dates from the raw scrapes in a data directory."""
    raw_df = dataset.raw_listings(_spark(), args.data_dir)
    loads.backfill(_get_existing_table(args), raw_df, args.first_date, args.last_date)


def _filter(args: Arguments) -> None:
    """Remove the listings that do not pass the business filter from the table."""
    retained_count = maintenance.filter_in_place(
        _get_existing_table(args), _build_filter_settings(args)
    )
    _print_json({"filtered_count": retained_count})


def _compact(args: Arguments) -> None:
    """Compact small files in the table and its quarantine, and list unreferenced directories."""
    table = _get_existing_table(args)
    if args.by_date:
        maintenance.cluster_by_date(table)
    for target in (table, get_quarantine_table(table)):
        target.compact()
        for folder in target.unused_folders():
            print(folder)


def _report(args: Arguments) -> None:
    """Print table statistics."""
    _print_json(report_as_dict(build_report(_get_existing_table(args).read())))


def _sql(args: Arguments) -> None:
    """Run a SQL statement against the table and its `quarantine` and `refreshes` views."""
    table = _get_existing_table(args)
    table.register(args.name)
    get_quarantine_table(table).register("quarantine")
    get_refresh_history(table).createOrReplaceTempView("refreshes")
    _write_or_show(table.spark.sql(args.statement), args)


def _archive_files(args: Arguments) -> None:
    """Archive feed files that have arrived since the last run to a data directory."""
    start_archive(
        stream_feed(_spark(), args.feed), args.data_dir, args.interval
    ).awaitTermination()


def _watch(args: Arguments) -> None:
    """Update a metrics or events table from the scrapes in a data directory, and show it."""
    spark = _spark()
    monitor = STREAM_MONITORS[args.watch]
    table = Table(spark, f"{args.data_dir}/watches/{args.watch}", monitor.schema)
    if not args.show_only:
        options = {"interval": args.interval}
        if args.watch == "bargains":
            options["benchmarks"] = price_benchmarks(
                dataset.stored_listings(spark, args.data_dir)
            )
        raw_stream = dataset.stream_raw_listings(spark, args.data_dir)
        monitor.start(raw_stream, table, **options).awaitTermination()
    _write_or_show(monitor.view(table.read()), args)


def _list_queries(_: Arguments) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(args: Arguments) -> None:
    """Run a built-in query on a data directory."""
    _write_or_show(all_queries()[args.query](_spark(), args.data_dir), args)


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _get_existing_table(args: Arguments) -> ListingTable:
    table = ListingTable(_spark(), args.table)
    if not table.version:
        raise FileNotFoundError(f"no table has been published at {table.location}")
    return table


def _read_source_rows(args: Arguments) -> DataFrame:
    return _spark().read.parquet(args.offered)


def _build_filter_settings(args: Arguments) -> settings.FilterSettings:
    return settings.FilterSettings(
        args.min_price, args.max_price, args.types, args.min_date
    )


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, indent=2))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.save(args.output, args.format, **_OUTPUT_OPTIONS[args.format])
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listing_lake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {
        "refresh": (
            _refresh,
            _add_feed_option,
            _add_table_option,
            _add_filter_options,
            _add_limit_options,
        ),
        "load": (_load, _add_feed_option, _add_table_option, _add_interval_option),
        "insert": (_insert, _add_source_options, _add_table_option),
        "upsert": (_upsert, _add_source_options, _add_table_option),
        "backfill": (
            _backfill,
            _add_data_dir_option,
            _add_date_range_options,
            _add_table_option,
        ),
        "filter": (_filter, _add_table_option, _add_filter_options),
        "compact": (_compact, _add_table_option, _add_layout_option),
        "report": (_report, _add_table_option),
        "sql": (_sql, _add_sql_options, _add_table_option, _add_output_options),
        "archive": (
            _archive_files,
            _add_feed_option,
            _add_data_dir_option,
            _add_interval_option,
        ),
        "watch": (
            _watch,
            _add_watch_options,
            _add_data_dir_option,
            _add_interval_option,
            _add_output_options,
        ),
        "queries": (_list_queries,),
        "run": (
            _run_query,
            _add_query_option,
            _add_data_dir_option,
            _add_output_options,
        ),
    }
    for name, (command, *option_groups) in commands.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser.add_argument)
    return parser


def _add_feed_option(add: Callable) -> None:
    add(
        "--feed",
        default=settings.DEFAULT_FEED_PATH,
        help="where the JSON Lines files are",
    )


def _add_table_option(add: Callable) -> None:
    add(
        "--table", default=settings.DEFAULT_TABLE_LOCATION, help="location of the table"
    )


def _add_filter_options(add: Callable) -> None:
    default = settings.DEFAULT_FILTER
    add(
        "--min-price",
        type=float,
        default=default.min_price_per_sqm,
        help="per square metre",
    )
    add(
        "--max-price",
        type=float,
        default=default.max_price_per_sqm,
        help="per square metre",
    )
    add(
        "--types", nargs="+", default=default.valid_property_types, help="types to keep"
    )
    add(
        "--min-date",
        default=default.min_date,
        help="keep listings scraped after this date",
    )


def _add_limit_options(add: Callable) -> None:
    add(
        "--max-rejected",
        type=_parse_fraction,
        default=1.0,
        help="refuse a larger share of bad lines",
    )
    add(
        "--max-lost",
        type=_parse_fraction,
        default=1.0,
        help="refuse to shrink the table by a larger share",
    )


def _add_interval_option(add: Callable) -> None:
    add(
        "--interval",
        help='keep running, and look for files this often, such as "5 minutes"',
    )


def _add_source_options(add: Callable) -> None:
    add("offered", help="Parquet file or folder with the seven listing columns")
    add("--order", default="row_id", help="the column that orders the rows of one id")


def _add_date_range_options(add: Callable) -> None:
    add("first_date", help="as YYYY-MM-DD")
    add("last_date", help="as YYYY-MM-DD; it is included")


def _add_layout_option(add: Callable) -> None:
    add(
        "--by-date",
        action="store_true",
        help="rewrite the whole table in order of scraping date",
    )


def _add_sql_options(add: Callable) -> None:
    add("statement", help="in Spark SQL")
    add(
        "--name",
        default=settings.DEFAULT_TABLE_NAME,
        help="the table's name in the statement",
    )


def _add_watch_options(add: Callable) -> None:
    add(
        "watch",
        choices=STREAM_MONITORS,
        help="its table is kept in the data folder, under watches/",
    )
    add(
        "--show-only",
        action="store_true",
        help="for use while the watch is running elsewhere",
    )


def _add_query_option(add: Callable) -> None:
    add(
        "query",
        choices=all_queries(),
        metavar="query",
        help="a name that `queries` lists",
    )


def _add_data_dir_option(add: Callable) -> None:
    add("data_dir", help="the data folder")


def _add_output_options(add: Callable) -> None:
    add("--rows", type=int, default=20, help="number of result rows to print")
    add("--output", help="write all rows to this new folder instead of printing")
    add(
        "--format",
        choices=_OUTPUT_OPTIONS,
        default="parquet",
        help="of the written files",
    )


def _parse_fraction(text: str) -> float:
    if not 0 <= (fraction := float(text)) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not between 0 and 1")
    return fraction
