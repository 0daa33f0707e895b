"""CLI entry point: run ``python -m listing_lake``, or pass this file to spark-submit."""

import sys

from listing_lake.cli import main

if __name__ == "__main__":
    sys.exit(main())
