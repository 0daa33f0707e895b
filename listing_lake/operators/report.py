"""Build the statistics report as a flat table or a single nested document."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.operators import statistics
from listing_lake.settings import TOP_MUNICIPALITIES

# Maps each keyed report section to the measures in its entries.
SECTIONS = {
    "property_type_stats": ("count", *statistics.PRICE_MEASURES),
    "top_municipalities": ("count", "avg_price_per_sqm", "date_range"),
}
_VALUE_COLUMNS = {
    "count_value": "bigint",
    "number_value": "double",
    "text_value": "string",
}


def build_report(listings: DataFrame, top_n: int = TOP_MUNICIPALITIES) -> DataFrame:
    """Build a report with one row for each property type and each of the ``top_n`` municipalities.

    Rows are keyed by ``section`` and ``name``. Measures that do not apply to a section are null.
    """
    type_entries = _entries(
        statistics.aggregate_by_type(listings), "property_type_stats", "property_type"
    )
    top_municipalities = statistics.get_top_municipalities(listings, top_n)
    municipality_entries = _entries(
        top_municipalities, "top_municipalities", "municipality"
    )
    return type_entries.unionByName(municipality_entries, allowMissingColumns=True)


def to_document(report: DataFrame) -> DataFrame:
    """Aggregate the report into a single row with ``total_records`` and one map per section.

    Each map goes from name to measures and is ordered by descending count.
    """
    type_count = F.when(F.col("section") == "property_type_stats", F.col("count"))
    total = F.zeroifnull(F.sum(type_count)).alias("total_records")
    return report.agg(total, *map(_ordered_map, SECTIONS))


def report_as_dict(report: DataFrame) -> dict[str, Any]:
    """Collect the report document as nested dictionaries, preserving entry order."""
    sections = [F.map_entries(section).alias(section) for section in SECTIONS]
    row = to_document(report).select("total_records", *sections).first()
    section_dicts = {
        name: {key: value.asDict() for key, value in row[name]} for name in SECTIONS
    }
    return {"total_records": row.total_records, **section_dicts}


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten to one row per ``section``, ``name`` and ``measure``, with typed value columns."""
    total = document.select(
        F.lit("").alias("name"), F.col("total_records").alias("count")
    )
    flattened = _unpivot_measures(total, "total_records")
    for section in SECTIONS:
        entries = document.select(F.explode(section).alias("name", "measures"))
        flattened = flattened.union(
            _unpivot_measures(entries.select("name", "measures.*"), section)
        )
    return flattened


def _entries(group_stats: DataFrame, section: str, key: str) -> DataFrame:
    labels = (F.lit(section).alias("section"), F.col(key).alias("name"))
    return group_stats.select(*labels, *SECTIONS[section])


def _ordered_map(section: str) -> Column:
    entry = F.struct(
        F.negative("count"), "name", F.struct(*SECTIONS[section]).alias("measures")
    )
    entries = F.sort_array(F.collect_list(F.when(F.col("section") == section, entry)))
    return F.map_from_arrays(entries["name"], entries["measures"]).alias(section)


def _unpivot_measures(entries: DataFrame, section: str) -> DataFrame:
    null_values = {
        name: F.lit(None).cast(dtype).alias(name)
        for name, dtype in _VALUE_COLUMNS.items()
    }
    column_by_dtype = {dtype: name for name, dtype in _VALUE_COLUMNS.items()}
    measure_structs = []
    for measure, dtype in entries.drop("name").dtypes:
        values = {
            **null_values,
            column_by_dtype[dtype]: F.col(measure).alias(column_by_dtype[dtype]),
        }
        measure_structs.append(
            F.struct(F.lit(measure).alias("measure"), *values.values())
        )
    return entries.select(
        F.lit(section).alias("section"), "name", F.inline(F.array(*measure_structs))
    )
