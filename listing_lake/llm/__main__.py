"""Run a text query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from listing_lake.llm import queries
from listing_lake.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m listing_lake.llm`` CLI."""
    parser = argparse.ArgumentParser(
        prog="python -m listing_lake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("data_dir", help="the folder with the text tables")
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(session_builder().getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
