"""Connected components and path compression, for paths of any length."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.skew import Lookup, split_by_group_size
from listing_lake.workspace import checkpoint

MAX_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` in the edge list with its component's minimum node as ``component``.

    Edges connect integer nodes with ``low < high``, and each distinct value of the ``scope``
    columns is a separate graph. A graph with at most ``MAX_EDGES_PER_TASK`` edges is solved in a
    single task; larger ones use distributed star contraction.
    """
    small_df, large_df = split_by_group_size(
        checkpoint(edges), scope, MAX_EDGES_PER_TASK
    )
    components = _components_in_tasks(small_df, scope)
    if large_df is not None:
        components = components.unionByName(_components_by_stars(large_df, list(scope)))
    return components


def compress_paths(pointers: DataFrame) -> DataFrame:
    """Point each ``node`` of a forest directly at its root. Roots have no row of their own.

    Uses pointer jumping: each iteration sets ``target`` to the grandparent, halving every path.
    """
    pointers = checkpoint(pointers)
    while True:
        next_hops = pointers.select(
            F.col("node").alias("target"), F.col("target").alias("onward")
        )
        joined = checkpoint(pointers.join(next_hops, "target", "left"))
        pointers = joined.select("node", F.coalesce("onward", "target").alias("target"))
        if joined.where(F.isnotnull("onward")).isEmpty():
            return pointers


def _components_in_tasks(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    def label_components(
        low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes, endpoints = np.unique(np.concatenate([low, high]), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return nodes, nodes[parent]

    @F.pandas_udf("node array<bigint>, component array<bigint>")
    def label_components_udf(low: pd.Series, high: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(label_components, low, high), columns=["node", "component"]
        )

    return (
        edges.groupBy(*scope)
        .agg(F.collect_list(F.struct("low", "high")).alias("edges"))
        .select(*scope, label_components_udf("edges.low", "edges.high").alias("labels"))
        .select(*scope, "labels.*")
        .select(*scope, F.inline(F.arrays_zip("node", "component")))
    )


def _components_by_stars(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Alternate the large-star and small-star steps until every component is one star.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    while True:
        forward = edges.select(
            *scope, F.col("low").alias("node"), F.col("high").alias("other")
        )
        large_star = _link_to_min_neighbour(
            forward.union(_to_directed_edges(edges, scope)), scope
        ).where(F.col("high") > F.col("node"))
        reverse = _to_directed_edges(large_star, scope)
        self_loops = reverse.withColumn("other", F.col("node"))
        small_star = _link_to_min_neighbour(reverse.union(self_loops).distinct(), scope)
        edges = checkpoint(small_star.select(*scope, "low", "high").distinct())
        labels = edges.select(
            *scope,
            F.explode(F.array("low", "high")).alias("node"),
            F.col("low").alias("component"),
        ).distinct()
        if labels.groupBy(*scope, "node").count().where(F.col("count") > 1).isEmpty():
            return labels


def _to_directed_edges(edges: DataFrame, scope: list[str]) -> DataFrame:
    return edges.select(
        *scope, F.col("high").alias("node"), F.col("low").alias("other")
    )


def _link_to_min_neighbour(adjacency: DataFrame, scope: list[str]) -> DataFrame:
    """Link each neighbour (``other``) to the minimum of ``node`` and all its neighbours."""
    min_nodes = adjacency.groupBy(*scope, "node").agg(
        F.min(F.least("node", "other")).alias("low")
    )
    edges = (
        Lookup(min_nodes, [*scope, "node"])
        .join_to(adjacency)
        .withColumnRenamed("other", "high")
    )
    return edges.where(F.col("low") < F.col("high"))
