"""Unit price trends for listings with a valid ``day``.

Listings are pre-aggregated by month or day, so window partitions hold at most one row per period.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from listing_lake.functions.dates import format_month_index, month_index
from listing_lake.schema import MARKET_KEYS, UNIT_PRICE


def compute_monthly_trend(listings: DataFrame) -> DataFrame:
    """Compute the monthly mean unit price per municipality and property type.

    Includes month-over-month and year-over-year ratios.
    """
    by_month = Window.partitionBy(*MARKET_KEYS).orderBy("month_no")

    def ratio_to_prior(lag_months: int) -> Column:
        prior_frame = by_month.rangeBetween(-lag_months, -lag_months)
        return F.col("avg_price_per_sqm") / F.max("avg_price_per_sqm").over(prior_frame)

    return (
        listings.groupBy(*MARKET_KEYS, month_index(F.col("day")).alias("month_no"))
        .agg(
            F.count("*").alias("listings"), F.avg(UNIT_PRICE).alias("avg_price_per_sqm")
        )
        .select(
            *MARKET_KEYS,
            format_month_index(F.col("month_no")).alias("month"),
            "listings",
            "avg_price_per_sqm",
            ratio_to_prior(1).alias("month_ratio"),
            ratio_to_prior(12).alias("year_ratio"),
        )
    )


def compute_rolling_unit_price(listings: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute each municipality's trailing count and mean unit price on days it has listings."""
    by_day = Window.partitionBy("municipality").orderBy("day_no")
    count, total = (
        rolling_sum(name, by_day, window_days - 1, 0) for name in ("listings", "total")
    )
    return (
        listings.groupBy("municipality", F.unix_date("day").alias("day_no"))
        .agg(F.count("*").alias("listings"), F.sum(UNIT_PRICE).alias("total"))
        .select(
            "municipality",
            F.date_from_unix_date("day_no").alias("as_of"),
            count.alias("listings"),
            (total / count).alias("avg_price_per_sqm"),
        )
    )


def rolling_sum(
    value: Column | str, window: WindowSpec, max_lag: int, min_lag: int
) -> Column:
    """Sum ``value`` over the range frame from ``max_lag`` to ``min_lag`` preceding, inclusive.

    Spark recomputes a sliding frame for every row, so this takes the difference of two cumulative
    sums, each of which needs only one addition per row.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -offset)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    return cumulative_sum(min_lag) - cumulative_sum(max_lag + 1)


def with_silent_days(counts: DataFrame) -> DataFrame:
    """Fill date gaps in daily counts with zeros. The unpartitioned window has one row per day."""
    days_to_next = F.datediff(F.lead("day").over(Window.orderBy("day")), "day")
    day_offset = F.col("later")
    filled_cols = {
        name: F.when(day_offset == 0, F.col(name)).otherwise(0)
        for name in counts.columns
    }
    return (
        counts.withColumn("silent_days", F.zeroifnull(days_to_next - 1))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "silent_days")))
        .withColumns(filled_cols | {"day": F.date_add("day", day_offset)})
        .select(*counts.columns)
    )
