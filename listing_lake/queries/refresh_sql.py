"""DuckDB reference SQL for the refresh queries."""

from listing_lake.queries.common_sql import (
    COLUMNS,
    CONTROL_TOTALS,
    DATE_RANGE,
    DIFF_QUERY,
    FEED_CTES,
    PASSES_FILTER,
    ROUNDED_MEAN,
    ROUNDED_MEASURES,
    SCRAPES_CTES,
)

FULL_REFRESH_RUN = f"""
WITH {FEED_CTES}, kept AS (SELECT * FROM firsts WHERE {PASSES_FILTER})
SELECT 'run' AS section, 'total_records' AS name, count(*) AS count FROM valid
UNION ALL BY NAME
SELECT 'run' AS section, 'filtered_count' AS name, count(*) AS count FROM kept
UNION ALL BY NAME
SELECT 'type' AS section, property_type AS name, {ROUNDED_MEASURES} FROM kept GROUP BY property_type
UNION ALL BY NAME (
    SELECT 'municipality' AS section, municipality AS name, count(*) AS count,
        {ROUNDED_MEAN}, {DATE_RANGE}
    FROM kept GROUP BY municipality ORDER BY count DESC, municipality LIMIT 10
)
"""

REFRESH_FILTERED_TABLE = (
    f"WITH {FEED_CTES} SELECT {COLUMNS} FROM firsts WHERE {PASSES_FILTER}"
)

REFRESH_AFTER_STOP = f"""
SELECT 'stopped' AS phase, property_type, {CONTROL_TOTALS} FROM stored_listings GROUP BY ALL
UNION ALL
SELECT 'restarted', property_type, {CONTROL_TOTALS} FROM ({REFRESH_FILTERED_TABLE}) GROUP BY ALL
"""

SCHEDULED_REFRESH_LOG = f"""
WITH {FEED_CTES},
ranked AS (
    SELECT line_id, id, {PASSES_FILTER} AS passes,
        row_number() OVER (PARTITION BY file_name, id ORDER BY line_id) AS rank
    FROM valid
)
SELECT file_name, count(*) AS lines_read, count(id) AS total_records,
    count(DISTINCT id) AS loaded_count, count(*) FILTER (rank = 1 AND passes) AS filtered_count
FROM feed_lines LEFT JOIN ranked USING (line_id) GROUP BY file_name
"""

LOAD_FEED = f"WITH {FEED_CTES} SELECT {COLUMNS} FROM firsts"

RELOAD_FROM_SCRAPES = f"WITH {SCRAPES_CTES} SELECT {COLUMNS} FROM firsts"

REFRESH_DIFF = f"WITH {SCRAPES_CTES}, old AS (FROM stored_listings), new AS (FROM firsts) {DIFF_QUERY}"
