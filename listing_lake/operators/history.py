"""Listing history derived from repeated scrapes of the same id.

Scrapes come from ``conversion.get_dated_scrapes`` and are first reduced to one entry per id and
day. This bounds every set and window by the number of days, however often an id is delivered.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from listing_lake.functions.dates import format_month_index, month_index
from listing_lake.schema import LISTING_VALUE_COLUMNS
from listing_lake.settings import MAX_ABSENCE_DAYS


def get_latest_state(scrapes: DataFrame) -> DataFrame:
    """Return each id's latest scrape by day, then ``seq``, with ``first_seen`` and ``days_seen``."""
    return (
        scrapes.groupBy("id")
        .agg(
            F.max_by(F.struct(*LISTING_VALUE_COLUMNS), F.struct("day", "seq")).alias(
                "listing"
            ),
            F.min("day").alias("first_seen"),
            F.size(F.collect_set("day")).cast("bigint").alias("days_seen"),
        )
        .select("id", "listing.*", "first_seen", "days_seen")
    )


def build_price_history(scrapes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per id, using the price of each day's last scrape."""
    window = _id_window_by_day()
    changes = (
        scrapes.groupBy("id", "day")
        .agg(F.max_by("price", "seq").alias("price"))
        .withColumn("previous_price", F.lag("price").over(window))
        .filter(~F.equal_null("price", "previous_price"))
    )
    return changes.select(
        "id",
        F.row_number().over(window).alias("version"),
        "price",
        "previous_price",
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
    )


def compute_monthly_revisions(
    price_history: DataFrame, max_factor: float = 2
) -> DataFrame:
    """Return the monthly count and mean relative size of price cuts and increases.

    Takes the output of ``build_price_history``. A change by more than a factor of ``max_factor``
    is probably a parsing error and is counted separately in ``jumps``.
    """
    ratio = F.col("price") / F.col("previous_price")
    is_plausible = ratio.between(1 / max_factor, max_factor)
    is_cut = is_plausible & (ratio < 1)
    is_raise = is_plausible & (ratio > 1)
    return (
        price_history.filter(F.isnotnull("previous_price"))
        .groupBy(month_index(F.col("valid_from")).alias("month"))
        .agg(
            F.count_if(is_cut).alias("cuts"),
            F.count_if(is_raise).alias("raises"),
            F.count_if(~is_plausible).alias("jumps"),
            F.avg(F.when(is_cut, 1 - ratio)).alias("mean_cut"),
            F.avg(F.when(is_raise, ratio - 1)).alias("mean_raise"),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def sessionize_scrapes(
    scrapes: DataFrame, max_gap_days: int = MAX_ABSENCE_DAYS
) -> DataFrame:
    """Return one row per id and session; a gap over ``max_gap_days`` starts a new session."""
    window = _id_window_by_day()
    daily = scrapes.groupBy("id", "day").agg(
        F.count("*").alias("scrapes"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
    )
    return (
        daily.withColumn("absence", F.datediff("day", F.lag("day").over(window)))
        .withColumn("spell", F.count_if(F.col("absence") > max_gap_days).over(window))
        .groupBy("id", "spell")
        .agg(
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            F.datediff(F.max("day"), F.min("day")).alias("days_on_market"),
            F.sum("scrapes").alias("scrapes"),
            F.min_by("first_price", "day").alias("first_price"),
            F.max_by("last_price", "day").alias("last_price"),
        )
        .drop("spell")
    )


def _id_window_by_day() -> WindowSpec:
    return Window.partitionBy("id").orderBy("day")
