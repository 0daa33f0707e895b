"""DuckDB reference SQL for the data quality queries."""

from listing_lake.queries.common_sql import (
    AFTER_CUTOFF,
    CONVERSION_CTES,
    DIFF_QUERY,
    FIELD_NAMES,
    PASSES_FILTER,
    ROUNDED_UNIT_PRICE,
    SCRAPES_CTES,
    WHITE_SPACE,
)

_SPACES = f"[{WHITE_SPACE}]*"
_MILLIONS = rf"(\p{{Nd}}+)(?:[.,](\p{{Nd}}+))?{_SPACES}(?i:mio\b\.?|million\w*)"
_NUMBER = rf"\p{{Nd}}+(?:[{WHITE_SPACE}]+\p{{Nd}}+|[,.''’]\p{{Nd}}{{3}})*"
_AMOUNT = rf"(?:{_MILLIONS}|{_NUMBER}(?:[.,]\p{{Nd}}{{1,2}})?)"
_CURRENCY = r"(?:[€$£]|(?i:chf|euros?|eur|\bfr\b|gbp|usd)\.?)"
_MONEY = rf"""coalesce(nullif(regexp_extract(raw_price,
    '{_CURRENCY}{_SPACES}{_AMOUNT}|'
    || '{_AMOUNT}(?:{_SPACES}[-–]{_SPACES}{_AMOUNT})?{_SPACES}(?:{_CURRENCY}|\.[-–])'
), ''), raw_price)"""
_AMOUNT_DIGITS = rf"""
CASE WHEN regexp_matches({_MONEY}, '^\P{{Nd}}*{_MILLIONS}')
    THEN regexp_extract({_MONEY}, '{_MILLIONS}', 1)
        || rpad(regexp_extract({_MONEY}, '{_MILLIONS}', 2), 6, '0')
    ELSE regexp_replace(
        regexp_extract({_MONEY}, '({_NUMBER})(?:\P{{Nd}}|$)', 1), '\P{{Nd}}', '', 'g'
    )
END"""
_LIKELY_DATES_CTE = rf"""
likely_dates AS (
    SELECT seq, scraping_date AS date_text,
        regexp_replace(date_text, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS text,
        regexp_extract_all(text, '\d+') AS numbers,
        try_cast(CASE WHEN regexp_full_match(text, '20\d\d(-\d\d?){{2}}([T ]\d\d(:\d\d){{1,2}})?')
                THEN array_to_string(numbers[:3], '-')
            WHEN regexp_full_match(text, '(\d\d?[./]){{2}}(20)?\d\d')
                THEN concat_ws('-', '20' || right(numbers[3], 2), numbers[2], numbers[1])
        END AS DATE) AS likely_date
    FROM raw_listings
)"""

PROFILE_RAW_FIELDS = f"""
WITH texts AS (
    SELECT field, value, count(*) AS copies
    FROM raw_listings
    UNPIVOT (value FOR field IN (id, raw_price, property_type, municipality, scraping_date))
    GROUP BY ALL
)
SELECT field,
    ((SELECT count(*) FROM raw_listings) - coalesce(sum(copies), 0))::BIGINT AS null_count,
    count(value) AS distinct_count, coalesce(max(copies) FILTER (value = ''), 0) AS empty_count,
    max(length(value))::INT AS max_length, first(value ORDER BY copies DESC, value) AS top_value,
    max(copies) AS top_count
FROM (SELECT unnest({FIELD_NAMES}) AS field) LEFT JOIN texts USING (field)
WHERE field <> 'living_area' GROUP BY field
UNION ALL BY NAME
SELECT 'living_area' AS field, count(*) - count(living_area) AS null_count,
    count(DISTINCT living_area) AS distinct_count
FROM raw_listings
"""

PRICE_FORMAT_PROFILE = rf"""
WITH {SCRAPES_CTES}
SELECT regexp_replace(regexp_replace(raw_price, '\pL+', 'a', 'g'), '\p{{Nd}}+', '9', 'g') AS shape,
    count(*) AS row_count, min(seq) AS first_seq, count(price) AS parsed_count,
    min(price) AS min_price, max(price) AS max_price
FROM priced WHERE raw_price IS NOT NULL GROUP BY shape
"""

MISREAD_PRICES = f"""
WITH records AS (SELECT * REPLACE ({_AMOUNT_DIGITS} AS raw_price) FROM raw_listings), {CONVERSION_CTES},
as_loaded AS (WITH {SCRAPES_CTES} SELECT seq, raw_price AS price_text, price AS loaded FROM valid)
SELECT seq, id, price_text, loaded AS price, valid.price AS likely_price, {PASSES_FILTER} AS would_pass
FROM valid JOIN as_loaded USING (seq) WHERE valid.price > loaded
"""

MISREAD_DATES = f"""
WITH {SCRAPES_CTES}, {_LIKELY_DATES_CTE}
SELECT seq, id, date_text, scraping_date, likely_date,
    ({AFTER_CUTOFF}) <> (likely_date > DATE '2020-03-05') AS crosses_cutoff
FROM valid JOIN likely_dates USING (seq) WHERE day IS NULL AND likely_date IS NOT NULL
"""

REPAIR_DIFF = f"""
WITH {_LIKELY_DATES_CTE},
records AS (
    SELECT raw_listings.* REPLACE (
        coalesce(nullif({_AMOUNT_DIGITS}, ''), raw_price) AS raw_price,
        coalesce(likely_date::VARCHAR, scraping_date) AS scraping_date,
        lower(trim(property_type, ' ')) AS property_type
    )
    FROM raw_listings JOIN likely_dates USING (seq)
), {CONVERSION_CTES},
new AS (FROM firsts WHERE {PASSES_FILTER}),
old AS (WITH {SCRAPES_CTES} FROM firsts WHERE {PASSES_FILTER})
{DIFF_QUERY}
"""

UNIT_PRICE_DRIFT = f"""
WITH {SCRAPES_CTES},
shares AS (
    SELECT date_trunc('month', feed_date) AS month,
        floor(ln(price_per_square_meter) / 0.2) AS bucket, count(*) AS n,
        n / sum(n) OVER (PARTITION BY month) AS share
    FROM valid GROUP BY month, bucket
),
before AS (SELECT month + INTERVAL 1 MONTH AS month, bucket, share AS share_before FROM shares)
SELECT strftime(month, '%Y-%m') AS feed_month, sum(n)::BIGINT AS scrapes,
    if(count(share_before) > 0, sum(abs(ifnull(share, 0) - ifnull(share_before, 0))) / 2, NULL)
        AS shift
FROM shares FULL JOIN before USING (month, bucket) GROUP BY month HAVING count(n) > 0
"""

DELIVERY_VOLUME = """
WITH days AS (
    SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS day
    FROM raw_listings
)
SELECT day, count(seq) AS row_count,
    avg(row_count) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline,
    coalesce(abs(row_count - baseline) > greatest(4 * sqrt(baseline), 0.3 * baseline), false)
        AS unusual
FROM days LEFT JOIN raw_listings ON feed_date = day GROUP BY day
"""

DELIVERY_LAG = f"""
WITH {SCRAPES_CTES}
SELECT strftime(feed_date, '%Y-%m') AS feed_month,
    CASE WHEN feed_date - day > 14 THEN 'late' WHEN feed_date - day >= 2 THEN 'delayed'
        WHEN feed_date >= day THEN 'prompt' WHEN feed_date < day THEN 'future'
        ELSE 'undated' END AS lag_class,
    count(*) AS row_count, max(feed_date - day)::INT AS max_lag_days
FROM labelled GROUP BY ALL
"""

AUDIT_UNIT_PRICES = f"""
SELECT row_id, id, price_per_square_meter AS offered, {ROUNDED_UNIT_PRICE} AS expected,
    coalesce(offered BETWEEN 500 AND 15000, false) <> (expected BETWEEN 500 AND 15000)
        AS crosses_band
FROM staged_listings
WHERE price > 0 AND isfinite(price) AND living_area > 0 AND isfinite(living_area)
    AND offered IS DISTINCT FROM expected
"""

# DuckDB's Levenshtein distance counts bytes, so it only prefilters candidate pairs. Two normalized
# names have an edit distance of 1 if they are equal after removing the first differing character.
CANONICAL_MUNICIPALITIES = rf"""
WITH RECURSIVE spellings AS (
    SELECT municipality, count(*) AS row_count,
        trim(regexp_replace(strip_accents(lower(municipality)), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')
            AS form
    FROM raw_listings WHERE municipality IS NOT NULL GROUP BY municipality
),
forms AS (
    SELECT form, length(form) AS size, sum(row_count) AS weight,
        first(municipality ORDER BY row_count DESC, municipality) AS commonest
    FROM spellings GROUP BY form
),
pointers AS MATERIALIZED (
    SELECT a.form AS source, first(b.form ORDER BY b.weight DESC, b.form) AS target
    FROM forms a JOIN forms b ON b.weight > a.weight AND abs(a.size - b.size) <= 1
    WHERE CASE WHEN levenshtein(a.form, b.form) <= 4 THEN list_bool_or([
        left(a.form, head) = left(b.form, head)
        AND substr(a.form, head + 1 + (a.size >= b.size)::INT)
            = substr(b.form, head + 1 + (b.size >= a.size)::INT)
        FOR head IN range(a.size + 1)
    ]) END
    GROUP BY a.form
),
rooted AS (
    SELECT form, commonest AS canonical FROM forms WHERE form NOT IN (SELECT source FROM pointers)
    UNION ALL
    SELECT source, canonical FROM rooted JOIN pointers ON target = form
)
SELECT municipality, row_count, canonical,
    (sum(row_count) OVER (PARTITION BY canonical))::BIGINT AS canonical_rows
FROM spellings JOIN rooted USING (form)
"""
