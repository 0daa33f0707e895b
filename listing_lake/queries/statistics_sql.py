"""DuckDB SQL equivalents of the statistics queries."""

from listing_lake.queries.common_sql import (
    DATE_RANGE,
    MEASURES,
    PASSES_FILTER,
    ROUNDED_MEAN,
    ROUNDED_MEASURES,
    SCRAPES_CTES,
)
from listing_lake.queries.quality_sql import CANONICAL_MUNICIPALITIES

APARTMENT_AND_HOUSE_PRICES = f"""
WITH {SCRAPES_CTES}
SELECT property_type, {ROUNDED_MEASURES} FROM firsts WHERE {PASSES_FILTER} GROUP BY property_type
"""

TOP_MUNICIPALITIES = f"""
WITH {SCRAPES_CTES}
SELECT municipality, (row_number() OVER (ORDER BY count(*) DESC, municipality))::INT AS position,
    count(*) AS count, {ROUNDED_MEAN}, {DATE_RANGE}
FROM firsts WHERE {PASSES_FILTER} GROUP BY municipality QUALIFY position <= 10
"""

STATS_BY_TYPE = f"""
SELECT property_type, {ROUNDED_MEASURES} FROM stored_listings
GROUP BY property_type ORDER BY count DESC, property_type
"""

STATS_BY_MUNICIPALITY = f"""
SELECT municipality, count(*) AS count, {ROUNDED_MEAN},
    min(scraping_date) AS earliest_date, max(scraping_date) AS latest_date
FROM stored_listings WHERE {PASSES_FILTER} GROUP BY municipality
"""

STATS_BY_CANONICAL_MUNICIPALITY = f"""
SELECT coalesce(canonical, municipality) AS municipality, count(*) AS count, {ROUNDED_MEAN},
    min(scraping_date) AS earliest_date, max(scraping_date) AS latest_date
FROM stored_listings LEFT JOIN ({CANONICAL_MUNICIPALITIES}) USING (municipality)
WHERE {PASSES_FILTER} GROUP BY 1
"""

MUNICIPALITY_COVERAGE = (
    f"SELECT municipality, {DATE_RANGE} FROM stored_listings GROUP BY ALL"
)

STATS_WITH_SUBTOTALS = f"""
SELECT CASE WHEN municipality IS NULL AND property_type IS NULL THEN 'total'
        WHEN municipality IS NULL THEN 'type' WHEN property_type IS NULL THEN 'municipality'
        ELSE 'both' END AS level,
    municipality, property_type, {MEASURES}
FROM stored_listings WHERE {PASSES_FILTER}
GROUP BY CUBE (municipality, property_type) HAVING count(*) > 0
"""

STATS_REPORT = f"""
WITH types AS (
    SELECT 'property_type_stats' AS section, property_type AS name, {ROUNDED_MEASURES}
    FROM stored_listings GROUP BY property_type
),
places AS (
    SELECT 'top_municipalities' AS section, municipality AS name, count(*) AS count,
        {ROUNDED_MEAN}, {DATE_RANGE}
    FROM stored_listings GROUP BY municipality ORDER BY count DESC, municipality LIMIT 10
),
entries AS (
    SELECT 'total_records' AS section, '' AS name, count(*) AS count FROM stored_listings
    UNION ALL BY NAME FROM types UNION ALL BY NAME FROM places
)
SELECT section, name, 'count' AS measure, count AS count_value FROM entries
UNION ALL BY NAME
SELECT section, name, measure, number_value FROM entries UNPIVOT (
    number_value FOR measure
    IN (avg_price, avg_area, avg_price_per_sqm, min_price_per_sqm, max_price_per_sqm)
)
UNION ALL BY NAME
SELECT section, name, 'date_range' AS measure, date_range AS text_value FROM places
"""

RECORD_COUNTS = f"""
WITH {SCRAPES_CTES}
SELECT (SELECT count(*) FROM raw_listings) AS rows_received,
    (SELECT count(*) FROM valid) AS total_records,
    count(*) AS loaded_count, count(*) FILTER ({PASSES_FILTER}) AS filtered_count
FROM firsts
"""

DAILY_LOAD_COUNTS = f"""
WITH {SCRAPES_CTES},
ranked AS (
    SELECT seq, {PASSES_FILTER} AS passes,
        row_number() OVER (PARTITION BY id ORDER BY feed_date, seq) AS rank
    FROM valid
)
SELECT feed_date, count(*) AS rows_received, count(rank) AS total_records,
    count(*) FILTER (rank = 1) AS loaded_count,
    count(*) FILTER (rank = 1 AND passes) AS filtered_count,
    (sum(filtered_count) OVER (ORDER BY feed_date))::BIGINT AS table_rows
FROM raw_listings LEFT JOIN ranked USING (seq) GROUP BY feed_date
"""
