"""Joins and splits for skewed keys such as municipality, where one value may cover most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from listing_lake.functions.columns import row_hash, unique_column_name
from listing_lake.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 2**20
ROWS_PER_SALT = 100_000

# Only the N most frequent keys are salted. Any other key holds less than 1/N of the rows.
_MOST_SALTED_KEYS = 100_000
_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table to be joined onto a much larger DataFrame.

    The table, which must have a flat schema, is checkpointed and its size is estimated. If it fits
    the broadcast limit, it is broadcast to avoid shuffling the large side. Otherwise a salted
    shuffle join spreads each hot key across tasks in proportion to its row count.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.values = checkpoint(lookup_df)
        self.keys = list(keys)
        self.count, size_bytes = _estimate_size(self.values)
        self._fits_broadcast = size_bytes <= BROADCAST_LIMIT_BYTES

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``rows`` on the left: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._fits_broadcast:
            return rows.join(F.broadcast(self.values), self.keys, how)
        return salted_join(rows, self.values, self.keys, how)


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most ``max_group_size`` and those in larger groups.

    The first DataFrame can safely be processed one group per task. The second is ``None`` if no
    group exceeds the limit.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_size"))
    large_groups = Lookup(
        group_sizes.filter(F.col("group_size") > max_group_size).select(*keys), keys
    )
    if not large_groups.count:
        return rows, None
    return large_groups.join_to(rows, "left_anti"), large_groups.join_to(
        rows, "left_semi"
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``rows`` in proportion to its row count.

    Non-key columns pass through as in a regular join, regardless of their names and types.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(base_name, rows, lookup_df)
        for base_name in ("hashed", "salts", "salt")
    )
    key_hash = F.xxhash64(*keys).alias(hash_col)
    hot_keys = checkpoint(
        rows.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
        .orderBy(F.desc(num_salts_col))
        .limit(_MOST_SALTED_KEYS)
    )

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(F.broadcast(hot_keys), hash_col, "left")
        return joined.withColumn(salt_col, salt_expr).drop(hash_col, num_salts_col)

    row_salt = F.when(
        F.isnotnull(num_salts_col), F.pmod(row_hash(rows), num_salts_col)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col(num_salts_col) - 1)))
    salted_rows = with_salt(rows, row_salt)
    replicated_lookup = with_salt(lookup_df, all_salts)
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size in bytes."""
    var_length_types = StringType | BinaryType
    var_length_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, var_length_types)
    ]
    byte_lengths = (F.zeroifnull(F.octet_length(name)) for name in var_length_cols)
    row_size = sum(byte_lengths, F.lit(_BYTES_PER_FIELD * len(df.columns)))
    count, size_bytes = df.agg(F.count("*"), F.sum(row_size)).first()
    return count, size_bytes or 0
