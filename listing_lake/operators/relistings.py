"""Detect properties relisted under new ids without pairwise comparison of listings.

Two listings are linked if municipality, type and area are equal, their dates are at most 30 days
apart and their prices differ by at most 2% of the lower one. Clusters are the connected components
of the resulting graph.

Prices are split into buckets (``strip``) narrow enough that any two prices in a bucket are within
tolerance. Each bucket is sessionized by day into *runs*, and a run is always connected. This leaves
only the edges between runs in nearby buckets, which depend on the daily minimum and maximum prices.
After the first aggregation, clustering scales with buckets and days rather than with listings.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.graphs import connected_components
from listing_lake.operators.skew import salted_join
from listing_lake.schema import MARKET_KEYS
from listing_lake.workspace import checkpoint

MAX_GAP_DAYS = 30
PRICE_DIVISOR = 50

_PROPERTY_KEYS = (*MARKET_KEYS, "living_area")
_CELL_KEYS = (*_PROPERTY_KEYS, "strip", "day_no")
_RUN_KEYS = [*_PROPERTY_KEYS, "run"]

# Maximum log price difference between linked listings, with a rounding margin in each direction.
_PRICE_BUCKET_WIDTH = 0.9999 * math.log1p(1 / PRICE_DIVISOR)
_MAX_LOG_PRICE_GAP = 1.0001 * math.log1p(1 / PRICE_DIVISOR)
# Exceeds the number of days in the calendar, so a price bucket and a day encode a unique run id.
_DAYS_PER_PRICE_BUCKET = 10_000_000


def cluster_relistings(listings: DataFrame) -> DataFrame:
    """Return the minimum id, size and earliest day of each listing's cluster.

    Listings must have a valid ``day``.
    """
    has_finite_price = F.col("price") < math.inf
    bucketed = listings.filter(has_finite_price).withColumns(
        {
            "strip": F.floor(F.ln("price") / _PRICE_BUCKET_WIDTH),
            "day_no": F.unix_date("day"),
        }
    )
    cells = checkpoint(_build_cells_with_runs(bucketed))
    clusters = (
        cells.select(*_CELL_KEYS, "run")
        .join(_assign_runs_to_clusters(cells), _RUN_KEYS)
        .drop("run")
    )
    clustered = salted_join(
        bucketed.select(*_CELL_KEYS, "id"), clusters, _CELL_KEYS, "inner"
    )
    # Distance is undefined for infinite prices, so those listings form singleton clusters.
    singletons = listings.filter(~has_finite_price).select("id", "id", F.lit(1), "day")
    return clustered.select("id", "cluster_id", "cluster_size", "first_seen").union(
        singletons
    )


def _build_cells_with_runs(bucketed: DataFrame) -> DataFrame:
    """Aggregate to one cell per property, price bucket and day, and assign its ``run`` id."""
    day = F.col("day_no")
    by_day = Window.partitionBy(*_PROPERTY_KEYS, "strip").orderBy("day_no")
    is_same_run = day - F.lag(day).over(by_day) <= MAX_GAP_DAYS
    return (
        bucketed.groupBy(*_CELL_KEYS)
        .agg(
            F.count("*").alias("listings"),
            F.min("id").alias("least_id"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .withColumn("run_start", F.when(is_same_run, None).otherwise(day))
        .withColumn(
            "run",
            F.col("strip") * _DAYS_PER_PRICE_BUCKET + F.max("run_start").over(by_day),
        )
        .drop("run_start")
    )


def _assign_runs_to_clusters(cells: DataFrame) -> DataFrame:
    runs = cells.groupBy(_RUN_KEYS).agg(
        F.min("least_id").alias("least_id"),
        F.sum("listings").alias("listings"),
        F.min("day_no").alias("day_no"),
    )
    components = connected_components(_build_run_edges(cells), _PROPERTY_KEYS)
    by_cluster = Window.partitionBy(*_PROPERTY_KEYS, F.coalesce("component", "run"))
    return runs.join(
        components.withColumnRenamed("node", "run"), _RUN_KEYS, "left"
    ).select(
        *_RUN_KEYS,
        F.min("least_id").over(by_cluster).alias("cluster_id"),
        F.sum("listings").over(by_cluster).alias("cluster_size"),
        F.date_from_unix_date(F.min("day_no").over(by_cluster)).alias("first_seen"),
    )


def _build_run_edges(cells: DataFrame) -> DataFrame:
    """Build edges from each run to its linked runs in higher price buckets.

    A bucket's cells in the 30 days before a given day all belong to one run, as do those in the
    30 days after it. Each cell is therefore compared only with the minimum price in each window.
    """
    is_own_bucket = F.col("strip") == F.col("upper_strip")
    price = F.col("price")
    max_bucket = F.floor((F.ln("highest") + _MAX_LOG_PRICE_GAP) / _PRICE_BUCKET_WIDTH)
    replicated = cells.withColumn(
        "upper_strip", F.explode(F.sequence("strip", max_bucket))
    ).select(
        *_PROPERTY_KEYS,
        "upper_strip",
        "day_no",
        "run",
        F.when(is_own_bucket, F.struct("lowest", "run")).alias("resident"),
        F.when(~is_own_bucket, F.col("highest")).alias("price"),
    )
    by_day = Window.partitionBy(*_PROPERTY_KEYS, "upper_strip").orderBy("day_no")
    cheapest = F.array(
        F.min("resident").over(by_day.rangeBetween(-MAX_GAP_DAYS, 0)),
        F.min("resident").over(by_day.rangeBetween(0, MAX_GAP_DAYS)),
    )
    return (
        replicated.withColumn("cheapest", cheapest)
        .withColumn("cheapest", F.explode("cheapest"))
        .filter((F.col("cheapest.lowest") - price) * PRICE_DIVISOR <= price)
        .withColumns({"low": F.col("run"), "high": F.col("cheapest.run")})
        .select(*_PROPERTY_KEYS, "upper_strip", "low", "high")
        .distinct()
        .drop("upper_strip")
    )
