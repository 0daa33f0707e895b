"""DuckDB reference SQL for the history queries."""

from listing_lake.queries.common_sql import COLUMNS, SCRAPES_CTES

LATEST_LISTING_SNAPSHOT = f"""
WITH {SCRAPES_CTES}
SELECT {COLUMNS}, min(day) OVER (PARTITION BY id) AS first_seen,
    count(DISTINCT day) OVER (PARTITION BY id) AS days_seen
FROM dated QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC, seq DESC) = 1
"""

LISTING_PRICE_HISTORY = f"""
WITH {SCRAPES_CTES},
daily AS (FROM dated QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY seq DESC) = 1),
starts AS (
    SELECT id, day, price, lag(price) OVER (PARTITION BY id ORDER BY day) AS previous_price
    FROM daily QUALIFY price IS DISTINCT FROM previous_price
)
SELECT id, (row_number() OVER by_day)::INT AS version, price, previous_price,
    day AS valid_from, lead(day) OVER by_day AS valid_to
FROM starts WINDOW by_day AS (PARTITION BY id ORDER BY day)
"""

PRICE_REVISIONS = f"""
SELECT strftime(valid_from, '%Y-%m') AS month,
    count(*) FILTER (ratio >= 0.5 AND ratio < 1) AS cuts,
    count(*) FILTER (ratio > 1 AND ratio <= 2) AS raises, count(*) - cuts - raises AS jumps,
    avg(1 - ratio) FILTER (ratio >= 0.5 AND ratio < 1) AS mean_cut,
    avg(ratio - 1) FILTER (ratio > 1 AND ratio <= 2) AS mean_raise
FROM (SELECT *, price / previous_price AS ratio FROM ({LISTING_PRICE_HISTORY}) WHERE version > 1)
GROUP BY month
"""

TIME_ON_MARKET = f"""
WITH {SCRAPES_CTES},
starts AS (
    SELECT id, day AS first_seen FROM dated
    QUALIFY coalesce(day - lag(day) OVER (PARTITION BY id ORDER BY day, seq) > 60, true)
)
SELECT dated.id, first_seen, max(day) AS last_seen, (last_seen - first_seen)::INT AS days_on_market,
    count(*) AS scrapes, first(price ORDER BY day, seq) AS first_price,
    last(price ORDER BY day, seq) AS last_price
FROM dated ASOF JOIN starts ON dated.id = starts.id AND day >= first_seen
GROUP BY dated.id, first_seen
"""

LISTINGS_ON_OFFER = f"""
WITH spells AS MATERIALIZED (
    SELECT *, max(last_seen) OVER () AS newest, newest - last_seen > 60 AS is_over
    FROM ({TIME_ON_MARKET})
),
days AS (
    SELECT unnest(generate_series(min(first_seen), max(newest), INTERVAL 1 DAY))::DATE AS day
    FROM spells
)
SELECT day, count(*) FILTER (first_seen = day) AS arrivals,
    count(*) FILTER (last_seen = day AND is_over) AS departures, count(id) AS on_offer
FROM days LEFT JOIN spells ON day BETWEEN first_seen AND if(is_over, last_seen, newest) GROUP BY day
"""

LISTING_SURVIVAL = f"""
WITH spells AS MATERIALIZED (
    SELECT year(first_seen)::INT AS start_year, days_on_market AS length,
        max(last_seen) OVER () - last_seen > 60 AS is_over
    FROM ({TIME_ON_MARKET})
)
SELECT start_year, days_on_market, count(*) FILTER (length = days_on_market) AS spells,
    count(*) FILTER (length = days_on_market AND is_over) AS ended, count(*) AS at_risk,
    product(1 - ended / at_risk) OVER (PARTITION BY start_year ORDER BY days_on_market) AS surviving
FROM (SELECT DISTINCT start_year, length AS days_on_market FROM spells)
JOIN spells USING (start_year) WHERE length >= days_on_market
GROUP BY start_year, days_on_market
"""
