"""DuckDB reference SQL for the filter queries."""

from listing_lake.queries.common_sql import (
    AFTER_CUTOFF,
    IN_BAND,
    PASSES_FILTER,
    SCRAPES_CTES,
    TYPE_ALLOWED,
)

FILTER_LISTINGS = f"SELECT * FROM stored_listings WHERE {PASSES_FILTER}"
FILTER_PRICE_BAND = f"SELECT * FROM stored_listings WHERE {IN_BAND}"
FILTER_PROPERTY_TYPE = f"SELECT * FROM stored_listings WHERE {TYPE_ALLOWED}"
FILTER_AFTER_DATE = f"SELECT * FROM stored_listings WHERE {AFTER_CUTOFF}"

FILTER_BREAKDOWN = f"""
SELECT {IN_BAND} AS in_band, {TYPE_ALLOWED} AS type_allowed, {AFTER_CUTOFF} AS after_cutoff,
    count(*) AS listings, count(*) / (SELECT count(*) FROM stored_listings) AS share
FROM stored_listings GROUP BY 1, 2, 3
"""

FILTER_BY_SETTINGS = """
SELECT setting_name, count(id) AS filtered_count, count(DISTINCT municipality) AS municipalities,
    avg(price_per_square_meter) AS avg_price_per_sqm
FROM filter_settings LEFT JOIN stored_listings
    ON price_per_square_meter BETWEEN min_price_per_sqm AND max_price_per_sqm
    AND list_contains(valid_property_types, property_type) AND scraping_date > min_date
GROUP BY setting_name
"""

SHADOWED_LISTINGS = f"""
WITH {SCRAPES_CTES},
later AS (
    SELECT id, min(seq) AS passing_seq, count(*) AS passing_rows
    FROM valid WHERE {PASSES_FILTER} GROUP BY id
)
SELECT id, seq AS first_seq,
    CASE WHEN NOT {IN_BAND} THEN 'price_band' WHEN NOT {TYPE_ALLOWED} THEN 'property_type'
        ELSE 'date' END AS failed_filter,
    passing_seq, passing_rows
FROM firsts JOIN later USING (id) WHERE NOT {PASSES_FILTER}
"""
