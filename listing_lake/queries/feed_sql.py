"""DuckDB reference SQL for the feed queries."""

from listing_lake.queries.common_sql import (
    FEED_CTES,
    FIELD_NAMES,
    FIELDS,
    PASSES_FILTER,
)

SCAN_FEED_FILES = f"""
WITH {FEED_CTES}
SELECT file_name, line_no, id, raw_price,
    if(area_type = 'number', living_area, NULL) AS living_area,
    property_type, municipality, scraping_date
FROM decoded JOIN lines USING (line_id)
"""

MALFORMED_LINES_PER_FILE = f"""
WITH {FEED_CTES}
SELECT file_name, count(*) AS lines_read,
    count(*) FILTER (reject_reason = 'malformed_json') AS lines_skipped
FROM outcomes GROUP BY file_name
"""

VALIDATE_RECORDS = f"WITH {FEED_CTES} SELECT line_id, {FIELDS} FROM records"

QUARANTINE_REJECTS = f"""
WITH {FEED_CTES}
SELECT file_name, line_no, reject_reason, line_text FROM outcomes WHERE reject_reason IS NOT NULL
"""

FIELD_ERRORS = (
    f"WITH {FEED_CTES} SELECT line_id, key AS field, found FROM fields WHERE NOT fits"
)

FEED_RECONCILIATION = f"""
WITH {FEED_CTES},
fates AS (SELECT line_id, if({PASSES_FILTER}, 'kept', 'filtered_out') AS fate FROM firsts)
SELECT file_name, coalesce(reject_reason, fate, 'duplicate_id') AS outcome, count(*) AS line_count
FROM outcomes LEFT JOIN fates USING (line_id) GROUP BY ALL
"""

FEED_SCHEMA_DRIFT = f"""
WITH {FEED_CTES}
SELECT key AS json_key, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file, max(file_name) AS last_file,
    list_contains({FIELD_NAMES}, key) AS known_key
FROM members GROUP BY key, json_type
"""

REDELIVERED_LINES = """
SELECT file_name, count(*) AS lines_read,
    count(*) FILTER (first_file < file_name) AS lines_redelivered,
    lines_redelivered / lines_read AS redelivered_share
FROM (SELECT *, min(file_name) OVER (PARTITION BY line_text) AS first_file FROM feed_lines)
GROUP BY file_name
"""

ARCHIVE_FEED_FILES = (
    f"WITH {FEED_CTES} SELECT seq, {FIELDS} FROM decoded JOIN lines USING (line_id)"
)
