"""Canonicalise municipality names that differ in case, whitespace, accents or typos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.text import edit_patterns, fold_name
from listing_lake.operators.graphs import compress_paths
from listing_lake.operators.skew import Lookup
from listing_lake.workspace import checkpoint


def build_canonical_names(records: DataFrame) -> DataFrame:
    """Map each ``municipality`` spelling to its canonical name, with row counts for both.

    Spellings are grouped by normalised name. A name one edit away from more frequent names is
    treated as a typo of the most frequent of them, which may itself be a typo. The most common
    spelling of the root of that chain becomes the canonical name for all of them.
    """
    spellings = checkpoint(
        records.filter(F.isnotnull("municipality"))
        .groupBy("municipality")
        .agg(F.count("*").alias("row_count"))
        .withColumn("form", fold_name(F.col("municipality")))
    )
    ranked = checkpoint(_rank_normalized_names(spellings))
    resolved = ranked.join(
        compress_paths(_find_best_fuzzy_matches(ranked)), "node", "left"
    ).withColumn("root", F.coalesce("target", "node"))
    canonical_names = resolved.groupBy("root").agg(
        F.min_by("commonest", "node").alias("canonical"),
        F.sum("weight").alias("canonical_rows"),
    )
    return (
        spellings.join(resolved, "form")
        .join(canonical_names, "root")
        .select("municipality", "row_count", "canonical", "canonical_rows")
    )


def with_canonical_names(listings: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Apply a ``build_canonical_names`` mapping, leaving unmatched municipalities unchanged."""
    lookup = Lookup(name_mapping.select("municipality", "canonical"), ["municipality"])
    return (
        lookup.join_to(listings, "left")
        .withColumn("municipality", F.coalesce("canonical", "municipality"))
        .select(*listings.columns)
    )


def _rank_normalized_names(spellings: DataFrame) -> DataFrame:
    """Assign each normalised name a ``node`` id, ordered by descending frequency, then by name."""
    most_common = F.min(F.struct(F.negative("row_count"), "municipality"))[
        "municipality"
    ]
    return (
        spellings.groupBy("form")
        .agg(F.sum("row_count").alias("weight"), most_common.alias("commonest"))
        .orderBy(F.desc("weight"), "form")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_best_fuzzy_matches(ranked_names: DataFrame) -> DataFrame:
    """Map each ``node`` to the most frequent name one edit away, as ``target``.

    Nodes with no strictly more frequent match are omitted. Edit patterns act as blocking keys:
    names that share one are within one edit of each other, so each name is compared only with its
    blocks' most frequent names, avoiding a self-join. A block has one name per possible character.
    """
    pattern_window = Window.partitionBy("pattern")
    return (
        ranked_names.select(
            "node", "weight", F.explode(edit_patterns("form")).alias("pattern")
        )
        .withColumns(
            {
                "best": F.min("node").over(pattern_window),
                "best_weight": F.max("weight").over(pattern_window),
            }
        )
        .filter(F.col("best_weight") > F.col("weight"))
        .groupBy("node")
        .agg(F.min("best").alias("target"))
    )
