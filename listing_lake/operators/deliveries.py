"""Monitor scraper deliveries for volume anomalies, lag, duplicates and distribution drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import (
    calendar_date,
    format_month_index,
    month_index,
    normalize_date,
)
from listing_lake.operators.trends import with_silent_days
from listing_lake.schema import UNIT_PRICE
from listing_lake.settings import ON_TIME_DAYS, PROMPT_DELIVERY_DAYS


def compute_delivery_volumes(
    records: DataFrame,
    baseline_days: int = 28,
    sigmas: float = 4,
    min_change_ratio: float = 0.3,
) -> DataFrame:
    """Compare daily record counts, including days with no data, to a trailing mean ``baseline``.

    A day is flagged ``unusual`` (e.g. a scraper outage or duplicate delivery) if it differs from
    the baseline by more than both ``sigmas`` Poisson standard deviations and ``min_change_ratio``
    times the baseline. The first threshold dominates in small feeds, the second in large ones.
    """
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    baseline_window = Window.orderBy("day").rowsBetween(-baseline_days, -1)
    tolerance = F.greatest(F.sqrt(baseline) * sigmas, baseline * min_change_ratio)
    return (
        records.groupBy(F.col("feed_date").alias("day"))
        .agg(F.count("*").alias("row_count"))
        .transform(with_silent_days)
        .withColumn("baseline", F.avg(row_count).over(baseline_window))
        .withColumn(
            "unusual", (F.abs(row_count - baseline) > tolerance).eqNullSafe(True)
        )
    )


def compute_delivery_lags(records: DataFrame) -> DataFrame:
    """Count records by delivery month and scrape-to-delivery lag class."""
    lag = F.col("lag")
    lag_class = (
        F.when(F.isnull(lag), "undated")
        .when(lag < 0, "future")
        .when(lag <= PROMPT_DELIVERY_DAYS, "prompt")
        .when(lag <= ON_TIME_DAYS, "delayed")
        .otherwise("late")
    )
    # Pre-aggregate so that dates are parsed once per distinct pair instead of once per record.
    return (
        records.groupBy("feed_date", "scraping_date")
        .count()
        .withColumn("scraping_date", normalize_date(F.col("scraping_date")))
        .withColumn(
            "lag", F.datediff("feed_date", calendar_date(F.col("scraping_date")))
        )
        .groupBy(
            F.date_format("feed_date", "yyyy-MM").alias("feed_month"),
            lag_class.alias("lag_class"),
        )
        .agg(F.sum("count").alias("row_count"), F.max(lag).alias("max_lag_days"))
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines and its exact duplicates of lines in earlier files (by file name).

    Only digests are shuffled, and a frequent line's window partition holds just one row per file.
    """
    digest = F.unhex(F.md5("line_text")).alias("digest")
    is_redelivered = F.min("file_name").over(Window.partitionBy("digest")) < F.col(
        "file_name"
    )
    return (
        lines.groupBy(digest, "file_name")
        .count()
        .withColumn("again", F.when(is_redelivered, F.col("count")).otherwise(0))
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("lines_read"),
            F.sum("again").alias("lines_redelivered"),
        )
        .withColumn(
            "redelivered_share", F.col("lines_redelivered") / F.col("lines_read")
        )
    )


def unit_price_drift(scrapes: DataFrame, log_width: float = 0.2) -> DataFrame:
    """Measure drift in the unit prices of valid scrapes between consecutive delivery months.

    ``shift`` is the total variation distance: the share of scrapes that would have to change price
    bucket for the two distributions to match. It is null if the previous month has no data. Markets
    move slowly, so a spike indicates that the scraper has switched currency or format.
    Buckets have equal width on a log scale, so sensitivity is the same at every price level.
    """
    share = F.col("count") / F.sum("count").over(Window.partitionBy("month_no"))
    prev_month_window = Window.orderBy("month_no").rangeBetween(-1, -1)
    prev_share = F.zeroifnull(
        F.max("share").over(prev_month_window.partitionBy("bucket"))
    )
    total_variation = F.sum(
        F.greatest(F.col("share") - F.col("share_before"), F.lit(0.0))
    )
    return (
        scrapes.groupBy(
            month_index(F.col("feed_date")).alias("month_no"),
            F.floor(F.ln(UNIT_PRICE) / log_width).alias("bucket"),
        )
        .count()
        .withColumn("share", share)
        .withColumn("share_before", prev_share)
        .groupBy("month_no")
        .agg(F.sum("count").alias("scrapes"), total_variation.alias("shift"))
        .select(
            format_month_index(F.col("month_no")).alias("feed_month"),
            "scrapes",
            F.when(F.count("*").over(prev_month_window) > 0, F.col("shift")).alias(
                "shift"
            ),
        )
    )
