"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def any_null(names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null. NaN does not count as null."""
    return any_of(F.isnull(name) for name in names)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def row_hash(df: DataFrame) -> Column:
    """Compute a hash of all columns that is stable across task retries.

    Spark cannot hash maps or variants, so types that may contain them are cast to string first.
    """

    def to_hashable(field: StructField) -> Column:
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        return (
            quoted_col(field.name).cast("string")
            if is_nested
            else quoted_col(field.name)
        )

    return F.xxhash64(*map(to_hashable, df.schema))


def explode_metrics(metrics: Mapping[str, float]) -> Column:
    """Explode a small mapping of metrics into one (``name``, ``value``) row per entry."""
    metrics_map = F.map_from_arrays(F.lit(list(metrics)), F.lit(list(metrics.values())))
    return F.explode(metrics_map).alias("name", "value")


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters reference it.

    Catalyst inlines a projected expression into every predicate it pushes down, which repeats
    a JSON parse or regex match several times per row. Predicates on a generator's output are not
    pushed down, so a single-element ``explode`` acts as a barrier. Use it in ``withColumn``.
    """
    return F.explode(F.array(expression))
