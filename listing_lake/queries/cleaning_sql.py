"""DuckDB SQL reference implementations of the cleaning queries."""

from listing_lake.queries.common_sql import (
    AFTER_CUTOFF,
    COLUMNS,
    CONVERSION_CTES,
    FIELDS,
    MEASURES_POSITIVE,
    SCRAPES_CTES,
)

CONVERT_LISTINGS = f"WITH {SCRAPES_CTES} SELECT seq, {COLUMNS} FROM valid"

EXTRACT_PRICE = f"""
WITH {SCRAPES_CTES}
SELECT seq, price,
    CASE WHEN raw_price IS NULL THEN 'missing_field' WHEN digits = '' THEN 'no_price'
        WHEN price IS NULL THEN 'unparsable_price' ELSE 'ok' END AS status
FROM priced
"""

NORMALIZE_DATES = f"""
WITH {SCRAPES_CTES}
SELECT seq, scraping_date, day AS calendar_date, coalesce({AFTER_CUTOFF}, false) AS after_cutoff
FROM labelled
"""

PRICED_RECORDS = f"""
WITH {SCRAPES_CTES}
SELECT seq, id, raw_price, price FROM priced WHERE price IS NOT NULL
"""

RECORDS_WITH_AREA = (
    "SELECT * FROM raw_listings WHERE living_area > 0 AND NOT isnan(living_area)"
)

UNIT_PRICES = f"""
WITH {SCRAPES_CTES}
SELECT seq, price, living_area, price_per_square_meter FROM labelled
WHERE price IS NOT NULL AND living_area > 0 AND NOT isnan(living_area)
"""

POSITIVE_OFFERS = f"SELECT * FROM staged_listings WHERE {MEASURES_POSITIVE}"

REJECTED_RECORDS = f"""
WITH {SCRAPES_CTES}
SELECT seq, {FIELDS}, reject_reason
FROM raw_listings JOIN (SELECT seq, reject_reason FROM labelled) USING (seq)
WHERE reject_reason IS NOT NULL
"""

FIRST_VALID_PER_ID = f"""
WITH {SCRAPES_CTES},
repeats AS (
    SELECT id, count(*) AS times_seen,
        count(*) FILTER (
            (v.price, v.living_area, v.property_type, v.municipality)
            <> (f.price, f.living_area, f.property_type, f.municipality)
        ) AS conflicting_rows
    FROM valid v JOIN firsts f USING (id) GROUP BY id
)
SELECT {COLUMNS}, seq, times_seen, conflicting_rows FROM firsts JOIN repeats USING (id)
"""

_NEAREST_VALUE_TEMPLATE = """coalesce(
    last_value({0} IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq),
    last_value({0} IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq DESC)
) AS {0}"""
_MISSING_FIELD_COUNT = "(living_area IS NULL)::INT + (property_type IS NULL)::INT + (municipality IS NULL)::INT"

COMPLETE_PARTIAL_SCRAPES = f"""
WITH known AS (
    SELECT * REPLACE (
        if(isfinite(living_area) AND living_area > 0, living_area, NULL) AS living_area
    )
    FROM raw_listings WHERE id IS NOT NULL
),
records AS (
    SELECT seq, id, raw_price, scraping_date, scraping_date AS date_text, {_MISSING_FIELD_COUNT} AS gaps,
        {", ".join(map(_NEAREST_VALUE_TEMPLATE.format, ["living_area", "property_type", "municipality"]))}
    FROM known
), {CONVERSION_CTES}
SELECT seq, id, raw_price, living_area, property_type, municipality, date_text AS scraping_date,
    gaps - ({_MISSING_FIELD_COUNT}) AS fields_filled, reject_reason IS NULL AS recovered
FROM labelled WHERE gaps > 0
"""
