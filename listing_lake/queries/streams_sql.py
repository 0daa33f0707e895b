"""DuckDB SQL equivalents of the streaming queries, computing final results in a single batch."""

from listing_lake.queries.common_sql import (
    COLUMNS,
    FEED_CTES,
    LOADABLE_CTE,
    PASSES_FILTER,
    FILTERED_CTES,
    CALENDAR_DATE,
    SCRAPES_CTES,
)

STREAM_FEED_LOAD = f"""
WITH {FEED_CTES}
SELECT * FROM stored_listings
UNION ALL
SELECT {COLUMNS} FROM firsts ANTI JOIN stored_listings USING (id)
"""

STREAM_UPSERT_NEWEST = f"""
WITH {LOADABLE_CTE}
SELECT {COLUMNS}
FROM (FROM stored_listings UNION ALL BY NAME FROM loadable WHERE {CALENDAR_DATE} IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {CALENDAR_DATE} DESC NULLS LAST, row_id DESC NULLS LAST
) = 1
"""

STREAM_REJECT_RATES = f"""
WITH {SCRAPES_CTES}
SELECT feed_date, coalesce(reject_reason, 'valid') AS outcome, count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY feed_date) AS share
FROM labelled GROUP BY feed_date, outcome
"""

STREAM_LIVE_STATISTICS = f"""
WITH {SCRAPES_CTES}
SELECT if(municipality IS NULL, 'type', 'municipality') AS section,
    coalesce(municipality, property_type) AS name, count(*) AS count,
    avg(price_per_square_meter) AS avg_price_per_sqm,
    min(scraping_date) AS earliest_date, max(scraping_date) AS latest_date
FROM firsts WHERE {PASSES_FILTER} GROUP BY GROUPING SETS (property_type, municipality)
"""

STREAM_WEEKLY_PRICES = f"""
WITH {SCRAPES_CTES},
counted AS (
    FROM dated WHERE feed_date - day <= 14
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY feed_date, seq) = 1
)
SELECT date_trunc('week', day)::DATE AS week_start, property_type, count(*) AS scrapes,
    avg(price_per_square_meter) AS avg_price_per_sqm
FROM counted GROUP BY ALL
"""

STREAM_PRICE_CHANGES = f"""
WITH {SCRAPES_CTES}
SELECT seq, id, feed_date, lag(price) OVER (PARTITION BY id ORDER BY seq) AS old_price,
    price AS new_price
FROM valid QUALIFY old_price <> new_price
"""

STREAM_DELISTINGS = """
WITH last_days AS (
    SELECT id, feed_date AS last_seen FROM raw_listings
    QUALIFY coalesce(
        lead(feed_date) OVER (PARTITION BY id ORDER BY feed_date), max(feed_date) OVER ()
    ) - feed_date > 60
)
SELECT r.id, last_seen, min(feed_date) AS first_seen, count(*) AS scrapes
FROM raw_listings r ASOF JOIN last_days l ON r.id = l.id AND feed_date <= last_seen
GROUP BY r.id, last_seen
"""

STREAM_BARGAIN_ALERTS = f"""
WITH {SCRAPES_CTES}, {FILTERED_CTES},
benchmarks AS (
    SELECT municipality, property_type, avg(price_per_square_meter) AS benchmark_price_per_sqm
    FROM passing GROUP BY ALL HAVING count(*) >= 5
)
SELECT id, seq, municipality, property_type, price_per_square_meter, benchmark_price_per_sqm
FROM valid JOIN benchmarks USING (municipality, property_type)
WHERE {PASSES_FILTER} AND 0.75 * benchmark_price_per_sqm - price_per_square_meter > 0.000001
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""
