"""A quarterly asking-price index from listings that were scraped in several quarters.

Uses the repeat-sales regression of Bailey, Muth and Nourse (1963). Comparing prices of the same
listing over time controls for changes in the property mix.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INDEX_SCHEMA = pa.schema(
    {"quarter": "string", "price_index": "double", "pairs": "int64"}
)


def repeat_listing_index(scrapes: DataFrame) -> DataFrame:
    """Return the index and pair count for each quarter connected to the earliest one (base 100).

    Expects the output of ``conversion.get_dated_scrapes``. Spark aggregates it to one row per
    quarter pair, so the system solved on the driver scales with the date range, not the row count.
    """
    quarter_pairs = _aggregate_quarter_pairs(scrapes).collect()
    rows = (
        _solve_index(*map(np.array, zip(*quarter_pairs, strict=True)))
        if quarter_pairs
        else []
    )
    return scrapes.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _INDEX_SCHEMA)
    )


def _aggregate_quarter_pairs(scrapes: DataFrame) -> DataFrame:
    """Count pairs of consecutive scrapes and sum their log price ratios per quarter pair."""
    listing_window = Window.partitionBy("id").orderBy("day")
    quarter = F.year("day") * 4 + F.quarter("day") - 1
    return (
        scrapes.groupBy("id", "day")
        .agg(
            F.min_by("price", "seq").alias("opening"),
            F.max_by("price", "seq").alias("closing"),
        )
        .select(
            F.lag(quarter).over(listing_window).alias("earlier"),
            quarter.alias("later"),
            (F.ln("opening") - F.ln(F.lag("closing").over(listing_window))).alias(
                "log_ratio"
            ),
        )
        .filter(F.col("earlier") < F.col("later"))
        .groupBy("earlier", "later")
        .agg(F.count("*"), F.sum("log_ratio"))
    )


def _solve_index(
    earlier: np.ndarray,
    later: np.ndarray,
    pair_counts: np.ndarray,
    log_ratios: np.ndarray,
) -> list[dict]:
    quarters = np.union1d(earlier, later)
    earlier, later = np.searchsorted(quarters, earlier), np.searchsorted(
        quarters, later
    )
    adjacency = np.zeros((len(quarters), len(quarters)))
    adjacency[earlier, later] = adjacency[later, earlier] = pair_counts
    degrees = adjacency.sum(axis=1)
    incoming_sums, outgoing_sums = (
        np.bincount(indices, log_ratios, len(quarters)) for indices in (later, earlier)
    )

    connected_idx = _find_connected_quarters(adjacency)
    free_idx = connected_idx[1:]
    normal_matrix = np.diag(degrees) - adjacency
    log_index = np.zeros(len(quarters))
    log_index[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        (incoming_sums - outgoing_sums)[free_idx],
    )
    return [
        {
            "quarter": f"{quarters[i] // 4:04d}-Q{quarters[i] % 4 + 1}",
            "price_index": 100 * np.exp(log_index[i]),
            "pairs": int(degrees[i]),
        }
        for i in connected_idx
    ]


def _find_connected_quarters(adjacency: np.ndarray) -> np.ndarray:
    visited = np.arange(len(adjacency)) == 0
    while (frontier := adjacency[visited].any(axis=0) & ~visited).any():
        visited |= frontier
    return np.flatnonzero(visited)
