"""DuckDB reference SQL for the load queries."""

from listing_lake.queries.common_sql import (
    COLUMNS,
    CONVERSION_CTES,
    LOADABLE_CTE,
    MEASURES,
    CALENDAR_DATE,
    SCRAPES_CTES,
    WHITE_SPACE,
)

_IS_NEW = "id NOT IN (SELECT id FROM stored_listings)"
_FIRST_BY_SEQ = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"
_INSERTED_CTE = f"""
inserted AS (
    SELECT * FROM loadable WHERE {_IS_NEW}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date, row_id) = 1
)"""

INSERT_NEW_LISTINGS = f"""
WITH {LOADABLE_CTE}
SELECT *, false AS inserted FROM stored_listings
UNION ALL
SELECT {COLUMNS}, true FROM loadable WHERE {_IS_NEW}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1
"""

UNSTORED_SCRAPES = f"WITH {SCRAPES_CTES} SELECT {COLUMNS} FROM firsts WHERE {_IS_NEW}"

APPEND_SCRAPES = f"SELECT * FROM stored_listings UNION ALL ({UNSTORED_SCRAPES})"

UPSERT_LISTINGS = f"""
WITH {LOADABLE_CTE},
winners AS (
    SELECT {COLUMNS} FROM loadable
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
)
SELECT w.*,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN w = s THEN 'unchanged' ELSE 'updated' END AS action
FROM winners w LEFT JOIN stored_listings s ON s.id = w.id
UNION ALL
SELECT *, 'unchanged' FROM stored_listings ANTI JOIN winners USING (id)
"""

RESUME_BATCH_LOADS = f"""
WITH {LOADABLE_CTE}, {_INSERTED_CTE}
SELECT load_date, count(*) AS rows_received,
    count(*) FILTER (row_id IN (SELECT row_id FROM loadable)) AS rows_offered,
    count(*) FILTER (row_id IN (SELECT row_id FROM inserted)) AS rows_inserted,
    (SELECT count(*) FROM stored_listings)
        + (SELECT count(*) FROM inserted WHERE load_date <= s.load_date) AS table_rows
FROM staged_listings s GROUP BY load_date
"""

UPDATE_STATS_PER_LOAD = f"""
WITH {LOADABLE_CTE}, {_INSERTED_CTE}
SELECT loads.load_date, property_type, {MEASURES}
FROM (SELECT DISTINCT load_date FROM staged_listings) loads
JOIN (FROM stored_listings UNION ALL BY NAME FROM inserted) listings
    ON listings.load_date IS NULL OR listings.load_date <= loads.load_date
GROUP BY ALL
"""

INCREMENTAL_LOAD_BY_DATE = f"""
WITH {SCRAPES_CTES}
SELECT {COLUMNS} FROM dated
WHERE coalesce(day > (SELECT max({CALENDAR_DATE}) FROM stored_listings), true) AND {_IS_NEW}
{_FIRST_BY_SEQ}
"""

BACKFILL_DATE_RANGE = f"""
WITH {SCRAPES_CTES},
spared AS (FROM stored_listings WHERE scraping_date NOT BETWEEN '2023-01-01' AND '2023-03-31')
SELECT * FROM spared
UNION ALL
SELECT {COLUMNS} FROM valid
WHERE scraping_date BETWEEN '2023-01-01' AND '2023-03-31' AND id NOT IN (SELECT id FROM spared)
{_FIRST_BY_SEQ}
"""

UNDO_LOAD = f"""
WITH {LOADABLE_CTE}, {_INSERTED_CTE}
SELECT *, NULL::DATE AS load_date, false AS reinstated FROM stored_listings
UNION ALL
SELECT {COLUMNS}, load_date, id IN (SELECT id FROM inserted WHERE load_date = '2024-09-30')
FROM loadable WHERE {_IS_NEW} AND load_date <> '2024-09-30'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date, row_id) = 1
"""

REPLAY_REPAIRED_REJECTS = rf"""
WITH records AS (
    SELECT * REPLACE (regexp_replace(raw_price, '[{WHITE_SPACE}]', ' ', 'g') AS raw_price)
    FROM raw_listings
    WHERE seq IN (WITH {SCRAPES_CTES} SELECT seq FROM labelled WHERE reject_reason = 'unparsable_price')
), {CONVERSION_CTES}
SELECT {COLUMNS}, seq FROM firsts WHERE {_IS_NEW}
"""
