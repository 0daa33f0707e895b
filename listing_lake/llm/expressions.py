"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["_place", "_variant"]

_NULL_ID_SORT_KEY = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``DOCUMENT_KEY`` to identify and order documents even with null or duplicate ids."""
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY))
    return docs.withColumns(
        {"_place": sort_key, "_variant": F.xxhash64(sanitized_text())}
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    df = df.withColumn("_fields", struct)
    names = df.schema["_fields"].dataType.names
    return df.withColumns({name: F.col("_fields")[name] for name in names}).drop(
        "_fields"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            index_range(F.ceil(F.log2(F.size(arr)))), arr, scan_step
        ),
    )


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Return the zero-based byte range ``[start, end)`` of a binary value."""
    return F.substring(data, start + 1, end - start)
