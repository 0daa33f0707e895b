"""DuckDB SQL equivalents of the table queries."""

from listing_lake.queries.common_sql import (
    COLUMNS,
    CONTROL_TOTALS,
    PASSES_FILTER,
    CALENDAR_DATE,
)

FILTER_TABLE_IN_PLACE = f"SELECT * FROM stored_listings WHERE {PASSES_FILTER}"

QUERY_STORED_TABLE = f"{FILTER_TABLE_IN_PLACE} ORDER BY id LIMIT 10"

PARTITION_TABLE_BY_MONTH = f"""
SELECT if({CALENDAR_DATE} IS NULL, 'undated', left(scraping_date, 7)) AS month, {CONTROL_TOTALS}
FROM stored_listings GROUP BY ALL
"""

CHECK_CONSTRAINTS = f"""
WITH listings AS (
    SELECT 'stored_listings' AS table_name, {COLUMNS} FROM stored_listings
    UNION ALL
    SELECT 'staged_listings', {COLUMNS} FROM staged_listings
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({COLUMNS}))
),
rules AS (
    SELECT 'not_null' AS rule, unnest(string_split('{COLUMNS}', ', ')) AS column_name
    UNION ALL SELECT 'unique', 'id'
    UNION ALL SELECT 'positive', unnest(['price', 'living_area', 'price_per_square_meter'])
)
SELECT table_name, rule, column_name, count(cells.table_name) AS rows_checked,
    CASE rule WHEN 'not_null' THEN rows_checked - count(value)
        WHEN 'unique' THEN count(value) - count(DISTINCT value)
        ELSE count(*) FILTER (try_cast(value AS DOUBLE) <= 0 OR isnan(try_cast(value AS DOUBLE)))
    END AS violations,
    violations = 0 AS passed
FROM (SELECT *, unnest(['stored_listings', 'staged_listings']) AS table_name FROM rules)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, rule, column_name
"""

OFFERS_IN_TABLE_LAYOUT = f"SELECT {COLUMNS} FROM staged_listings"
