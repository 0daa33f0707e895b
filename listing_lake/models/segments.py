"""Cluster municipalities into market segments by price level, home size and share of houses."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from listing_lake.schema import UNIT_PRICE
from listing_lake.workspace import checkpoint

_FEATURES = ("price_level", "home_size", "house_share")

# A standard deviation below this is just rounding error in the means.
_MIN_STDDEV = 1e-12

Point = list[float]


def segment_markets(
    listings: DataFrame, num_segments: int = 5, min_listings: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``segment`` (1 = cheapest) to each municipality with enough listings.

    Municipalities are weighted equally. Returns fewer than ``num_segments`` segments only if there
    are fewer distinct feature vectors.
    """
    markets = checkpoint(
        _build_market_features(listings).filter(F.col("listings") >= min_listings)
    )
    if markets.isEmpty():
        return markets.select("municipality", "listings", F.lit(1).alias("segment"))

    points = _standardize_features(markets)
    vectors = points.select(array_to_vector("point").alias("features"))
    # The block solver fails when there are fewer points than clusters.
    model = KMeans(k=num_segments, seed=seed, tol=0.05, solver="row").fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    clusters = _aggregate_clusters(points, centroids)
    # K-means may leave a cluster empty. Split another, using its min and max points as centroids.
    while len(clusters) < num_segments and (
        splittable := [c for c in clusters if c.least != c.greatest]
    ):
        other_centroids = [centroids[c.cluster] for c in clusters if c != splittable[0]]
        centroids = [*other_centroids, splittable[0].least, splittable[0].greatest]
        clusters = _aggregate_clusters(points, centroids)

    cluster_ids_by_price = F.lit([c.cluster for c in clusters])
    segment = F.array_position(cluster_ids_by_price, _nearest_centroid(centroids)).cast(
        "int"
    )
    return points.select("municipality", "listings", segment.alias("segment"))


def _build_market_features(listings: DataFrame) -> DataFrame:
    finite_area = F.least("living_area", F.lit(sys.float_info.max))
    return listings.groupBy("municipality").agg(
        F.count("*").alias("listings"),
        F.avg(F.ln(UNIT_PRICE)).alias("price_level"),
        F.avg(F.ln(finite_area)).alias("home_size"),
        F.avg((F.col("property_type") == "house").cast("double")).alias("house_share"),
    )


def _standardize_features(markets: DataFrame) -> DataFrame:
    moments = [F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURES]
    z_scores = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(
            _FEATURES, markets.agg(*moments).first(), strict=True
        )
    ]
    return markets.withColumn("point", F.array(*z_scores))


def _aggregate_clusters(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Return one summary row per non-empty cluster, sorted by ascending price level."""
    summary = points.groupBy(_nearest_centroid(centroids).alias("cluster")).agg(
        F.avg("price_level").alias("price_level"),
        F.min("point").alias("least"),
        F.max("point").alias("greatest"),
    )
    return sorted(summary.collect(), key=lambda row: (row.price_level, row.cluster))


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index of the centroid nearest to ``point``."""
    point = F.col("point")

    def with_distance(centroid: Column, index: Column) -> Column:
        distance = sum(
            (point[axis] - centroid[axis]) ** 2 for axis in range(len(_FEATURES))
        )
        return F.struct(distance.alias("distance"), index.alias("index"))

    return F.array_min(F.transform(F.lit(centroids), with_distance))["index"]
