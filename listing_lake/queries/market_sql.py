"""DuckDB reference SQL for the market queries."""

from listing_lake.queries.common_sql import IN_BAND, FILTERED_CTES

MONTHLY_PRICE_TREND = f"""
WITH {FILTERED_CTES},
months AS (
    SELECT municipality, property_type, date_trunc('month', day) AS start, count(*) AS listings,
        avg(price_per_square_meter) AS mean
    FROM passing_dated GROUP BY ALL
)
SELECT municipality, property_type, strftime(m.start, '%Y-%m') AS month, m.listings,
    m.mean AS avg_price_per_sqm,
    m.mean / any_value(other.mean) FILTER (other.start = m.start - INTERVAL 1 MONTH) AS month_ratio,
    m.mean / any_value(other.mean) FILTER (other.start = m.start - INTERVAL 1 YEAR) AS year_ratio
FROM months m JOIN months other USING (municipality, property_type)
GROUP BY municipality, property_type, m.start, m.listings, m.mean
"""

ROLLING_UNIT_PRICE = f"""
WITH {FILTERED_CTES}
SELECT days.municipality, as_of, count(*) AS listings,
    avg(price_per_square_meter) AS avg_price_per_sqm
FROM (SELECT DISTINCT municipality, day AS as_of FROM passing_dated) days
JOIN passing_dated p ON p.municipality = days.municipality AND day BETWEEN as_of - 89 AND as_of
GROUP BY ALL
"""

UNIT_PRICE_QUARTILES = f"""
WITH {FILTERED_CTES}
SELECT municipality, property_type, count(*) AS listings,
    quantile_cont(price_per_square_meter, 0.25) AS q1,
    quantile_cont(price_per_square_meter, 0.5) AS median,
    quantile_cont(price_per_square_meter, 0.75) AS q3
FROM passing GROUP BY ALL
"""

UNIT_PRICE_HISTOGRAM = """
SELECT property_type, (floor(least(price_per_square_meter, 30000) / 500) * 500)::INT AS bucket_from,
    count(*) AS listings,
    sum(listings) OVER (PARTITION BY property_type ORDER BY bucket_from)
        / sum(listings) OVER (PARTITION BY property_type) AS cumulative_share
FROM stored_listings GROUP BY property_type, bucket_from
"""

LOCAL_PRICE_OUTLIERS = f"""
WITH finite AS (FROM stored_listings WHERE isfinite(price_per_square_meter)),
sorted AS (
    SELECT municipality, property_type, list_sort(list(price_per_square_meter)) AS prices
    FROM finite GROUP BY ALL HAVING count(*) >= 8
),
quartiles AS (
    SELECT municipality, property_type,
        prices[ceil(len(prices) / 4)::INT] AS q1, prices[ceil(3 * len(prices) / 4)::INT] AS q3
    FROM sorted
)
SELECT id, municipality, property_type, price_per_square_meter, q1, q3,
    CASE WHEN q1 - 1.5 * (q3 - q1) - price_per_square_meter > 0.001 THEN 'low'
        WHEN price_per_square_meter - (q3 + 1.5 * (q3 - q1)) > 0.001 THEN 'high' END AS side,
    {IN_BAND} AS in_band
FROM finite JOIN quartiles USING (municipality, property_type) WHERE side IS NOT NULL
"""

CHEAPEST_PER_MUNICIPALITY = f"""
WITH {FILTERED_CTES}
SELECT municipality, property_type,
    (row_number() OVER (
        PARTITION BY municipality, property_type ORDER BY price_per_square_meter, id
    ))::INT AS position,
    id, price, living_area, price_per_square_meter
FROM passing QUALIFY position <= 5
"""

COMPARABLE_VALUATION = f"""
WITH {FILTERED_CTES}
SELECT own.id, count(other.id) AS comparables,
    avg(other.price_per_square_meter) * own.living_area AS estimated_price,
    own.price / estimated_price AS price_ratio
FROM passing_dated own LEFT JOIN passing_dated other
    ON own.municipality = other.municipality AND own.property_type = other.property_type
    AND own.day - other.day BETWEEN 1 AND 365
    AND abs(floor(own.living_area) - floor(other.living_area)) <= 10
GROUP BY own.id, own.price, own.living_area
"""

RELISTING_CLUSTERS = f"""
WITH RECURSIVE {FILTERED_CTES},
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM passing_dated a JOIN passing_dated b USING (municipality, property_type, living_area)
    WHERE abs(a.day - b.day) <= 30 AND 50 * abs(a.price - b.price) <= least(a.price, b.price)
),
reached AS (
    SELECT id, id AS member FROM passing_dated
    UNION
    SELECT id, target FROM reached JOIN links ON source = member
)
SELECT reached.id, min(member) AS cluster_id, count(*) AS cluster_size, min(day) AS first_seen
FROM reached JOIN passing_dated ON passing_dated.id = member GROUP BY reached.id
"""
