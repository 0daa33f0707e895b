"""Inventory and time-on-market metrics based on ``history.sessionize_scrapes``.

Sessions are pre-aggregated by day, so each window partition holds one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.trends import with_silent_days
from listing_lake.settings import MAX_ABSENCE_DAYS
from listing_lake.workspace import checkpoint


def compute_daily_inventory(
    sessions: DataFrame, max_absence_days: int = MAX_ABSENCE_DAYS
) -> DataFrame:
    """Count started, ended and active (``on_offer``) sessions per day up to the latest scrape.

    A session ends on the day it was last seen, but only once it has been missing for more than
    ``max_absence_days``. Until then it stays active, so counts for recent days may still change.
    """
    session_counts = checkpoint(sessions.groupBy("first_seen", "last_seen").count())
    ended_count = F.when(
        _has_ended(session_counts, max_absence_days), F.col("count")
    ).otherwise(0)
    events = F.stack(
        F.lit(2),
        "first_seen",
        "count",
        F.lit(None),
        "last_seen",
        F.lit(None),
        ended_count,
    )
    cumulative_net_change = F.sum(F.col("arrivals") - F.col("departures")).over(
        Window.orderBy("day")
    )
    return (
        session_counts.select(events.alias("day", "arrivals", "departures"))
        .groupBy("day")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("arrivals", "departures")
            )
        )
        .transform(with_silent_days)
        .withColumn("on_offer", cumulative_net_change + F.col("departures"))
    )


def compute_survival_curves(
    sessions: DataFrame, max_absence_days: int = MAX_ABSENCE_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate by start year and days on market.

    Sessions seen within ``max_absence_days`` of the latest scrape may still be active, so they are
    right-censored and only count as ``at_risk``. Treating them as ended would understate the time
    on market of recent listings.
    """
    start_year = F.year("first_seen").alias("start_year")
    session_counts = checkpoint(
        sessions.groupBy(start_year, "days_on_market", "last_seen").count()
    )
    has_ended = _has_ended(session_counts, max_absence_days)
    by_duration = Window.partitionBy("start_year").orderBy("days_on_market")
    by_duration_desc = Window.partitionBy("start_year").orderBy(
        F.desc("days_on_market")
    )
    return (
        session_counts.groupBy("start_year", "days_on_market")
        .agg(
            F.sum("count").alias("spells"),
            F.sum(F.when(has_ended, F.col("count")).otherwise(0)).alias("ended"),
        )
        .withColumn("at_risk", F.sum("spells").over(by_duration_desc))
        .withColumn(
            "surviving",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(by_duration),
        )
    )


def _has_ended(sessions: DataFrame, max_absence_days: int) -> Column:
    (latest_scrape_date,) = sessions.agg(F.max("last_seen")).first()
    return F.datediff(F.lit(latest_scrape_date), "last_seen") > max_absence_days
