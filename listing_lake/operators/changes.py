"""Change detection between stored and incoming listings. Ids must be unique in each input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.dates import calendar_date
from listing_lake.schema import LISTING_VALUE_COLUMNS


def diff_listings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` id, listing the changed columns."""
    return diff_pairs(_join_old_and_new(old_df, new_df, "full"))


def diff_pairs(pairs: DataFrame) -> DataFrame:
    """Like ``diff_listings``, for rows with an ``id`` and nullable ``old`` and ``new`` structs."""
    change_type = (
        F.when(F.equal_null("old", "new"), None)
        .when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_cols = [
        F.when(F.col(f"old.{name}") != F.col(f"new.{name}"), name)
        for name in LISTING_VALUE_COLUMNS
    ]
    return pairs.select(
        "id",
        change_type.alias("change"),
        F.when(_has_changed(), F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    ).filter(F.isnotnull("change"))


def get_effective_updates(updates: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop no-op updates and label the rest with an ``action``: ``inserted`` or ``updated``."""
    action = F.when(F.isnull("old"), "inserted").when(_has_changed(), "updated")
    return (
        _join_old_and_new(stored_df, updates, "right")
        .select("id", "new.*", action.alias("action"))
        .filter(F.isnotnull("action"))
    )


def drop_stale_updates(updates: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop updates older than the stored listing with the same id. Requires a valid ``day``."""
    stored_days = stored_df.select(
        F.col("id").alias("stored_id"),
        calendar_date(F.col("scraping_date")).alias("stored_day"),
    )
    is_stale = (F.col("id") == F.col("stored_id")) & (
        F.col("stored_day") > F.col("day")
    )
    return updates.join(stored_days, is_stale, "left_anti")


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
    values = F.struct(*LISTING_VALUE_COLUMNS)
    return old_df.select("id", values.alias("old")).join(
        new_df.select("id", values.alias("new")), "id", how
    )


def _has_changed() -> Column:
    return F.col("old") != F.col("new")
