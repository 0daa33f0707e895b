"""Entry points that run each job and analysis on a data directory as ``query(spark, data_dir)``.

The input tables are described in ``listing_lake.sources.dataset``. Queries never modify them:
jobs write to a new scratch directory. Each ``*_sql`` module provides a DuckDB SQL reference
implementation of the matching PySpark module, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's modules, keyed by name."""
    modules = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: value
        for module in modules
        for name, value in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(value)
        and value.__module__ == module.name
        and name[0] != "_"
    }
