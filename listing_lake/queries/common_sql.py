"""DuckDB SQL fragments shared by the reference queries.

The SQL favours easy verification over performance: it uses full group sorts and pairwise joins,
which the Spark code avoids.
"""

COLUMNS = "id, scraping_date, property_type, municipality, price, living_area, price_per_square_meter"
FIELDS = "id, raw_price, living_area, property_type, municipality, scraping_date"
FIELD_NAMES = "['id', 'raw_price', 'living_area', 'property_type', 'municipality', 'scraping_date']"
WHITE_SPACE = r"\p{Z}\t-\r\x{85}"

IN_BAND = "price_per_square_meter BETWEEN 500 AND 15000"
TYPE_ALLOWED = "property_type IN ('apartment', 'house')"
AFTER_CUTOFF = "scraping_date > '2020-03-05'"
PASSES_FILTER = f"({IN_BAND} AND {TYPE_ALLOWED} AND {AFTER_CUTOFF})"
MEASURES_POSITIVE = """(
    price > 0 AND living_area > 0 AND price_per_square_meter > 0
    AND NOT (isnan(price) OR isnan(living_area) OR isnan(price_per_square_meter))
)"""

NORMALIZED_DATE = r"regexp_replace(scraping_date, '(?s)^(.{4})(..)(..)$', '\1-\2-\3')"
CALENDAR_DATE = r"""
CASE WHEN regexp_full_match(scraping_date, '\d{4}-\d\d-\d\d') AND scraping_date >= '0001'
    THEN try_cast(scraping_date AS DATE) END"""

ROUNDED_UNIT_PRICE = "printf('%.2f', price / living_area)::DOUBLE"
_MEAN_IN_CENTS = "printf('%.2f', printf('%.9f', avg({}))::DOUBLE)::DOUBLE"
ROUNDED_MEAN = f"{_MEAN_IN_CENTS.format('price_per_square_meter')} AS avg_price_per_sqm"
ROUNDED_MEASURES = f"""
    count(*) AS count,
    {_MEAN_IN_CENTS.format("price")} AS avg_price,
    {_MEAN_IN_CENTS.format("living_area")} AS avg_area,
    {ROUNDED_MEAN},
    printf('%.2f', min(price_per_square_meter))::DOUBLE AS min_price_per_sqm,
    printf('%.2f', max(price_per_square_meter))::DOUBLE AS max_price_per_sqm"""
MEASURES = """
    count(*) AS count, avg(price) AS avg_price, avg(living_area) AS avg_area,
    avg(price_per_square_meter) AS avg_price_per_sqm,
    min(price_per_square_meter) AS min_price_per_sqm,
    max(price_per_square_meter) AS max_price_per_sqm"""
DATE_RANGE = "min(scraping_date) || ' to ' || max(scraping_date) AS date_range"
CONTROL_TOTALS = """
    count(*) AS listings, sum(price) AS total_price, min(id) AS min_id, max(id) AS max_id"""

# Reads "records"; defines "priced", "labelled" (reject reason), "valid" and "firsts" (first per id).
# A Unicode digit's value is its offset within its contiguous range of digit code points, modulo 10.
CONVERSION_CTES = rf"""
digit_runs AS (
    SELECT *, replace(
        regexp_extract(raw_price, '\p{{Nd}}([{WHITE_SPACE}]*\p{{Nd}})*'), ' ', ''
    ) AS digits
    FROM records
),
priced AS (
    SELECT * REPLACE ({NORMALIZED_DATE} AS scraping_date),
        CASE WHEN regexp_full_match(digits, '[0-9]+') THEN digits::DOUBLE
            WHEN regexp_full_match(digits, '\p{{Nd}}+') THEN array_to_string([
                (list_position([
                    regexp_matches(chr(greatest(unicode(digit) - back, 1)::INT), '\p{{Nd}}')
                    FOR back IN range(1, 51)
                ], false) - 1) % 10 FOR digit IN string_split(digits, '')
            ], '')::DOUBLE END AS price
    FROM digit_runs
),
labelled AS (
    SELECT *, {ROUNDED_UNIT_PRICE} AS price_per_square_meter, {CALENDAR_DATE} AS day,
        CASE WHEN id || raw_price || living_area || property_type || municipality || scraping_date
                IS NULL THEN 'missing_field'
            WHEN digits = '' THEN 'no_price'
            WHEN price IS NULL THEN 'unparsable_price'
            WHEN living_area <= 0 THEN 'non_positive_area'
            WHEN NOT {MEASURES_POSITIVE} THEN 'non_positive_value' END AS reject_reason
    FROM priced
),
valid AS (SELECT * FROM labelled WHERE reject_reason IS NULL),
firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)"""

# Converts the raw records. "dated" holds valid rows scraped on or before their feed date.
SCRAPES_CTES = f"""
records AS (SELECT * FROM raw_listings), {CONVERSION_CTES},
dated AS (SELECT * FROM valid WHERE day <= feed_date)"""

# Parses the feed into "lines", "objects" and "members", converts the valid records, and lists each
# line's reject reason in "outcomes". The extra regex check is needed because DuckDB's json_valid
# accepts trailing commas and alternative spellings of NaN and Infinity.
FEED_CTES = rf"""
lines AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_id) AS seq,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        regexp_replace(line_text, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS body
    FROM feed_lines
),
objects AS MATERIALIZED (
    SELECT * FROM lines
    WHERE starts_with(body, '{{') AND json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"|NaN|-?Infinity|null', '_', 'g'), '(?i),\s*[}}\]]|n|-_'
    )
),
members AS (
    SELECT line_id, file_name, member.key, member.value ->> '$' AS text,
        CASE member.type WHEN 'VARCHAR' THEN 'string'
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM objects, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
),
fields AS (
    SELECT line_id, key, text, coalesce(json_type, 'absent') AS found,
        regexp_replace(text, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS trimmed,
        CASE WHEN found = 'number' THEN text::DOUBLE
            WHEN found = 'boolean' THEN text::BOOLEAN::DOUBLE
            WHEN found = 'string' AND regexp_full_match(
                trimmed, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'
            ) THEN try_cast(trimmed AS DOUBLE) END AS number,
        if(key = 'living_area', number IS NOT NULL, found = 'string') AS fits
    FROM (SELECT line_id, unnest({FIELD_NAMES}) AS key FROM objects)
    LEFT JOIN members USING (line_id, key)
),
decoded AS (
    SELECT line_id,
        any_value(text) FILTER (key = 'id' AND fits) AS id,
        any_value(text) FILTER (key = 'raw_price' AND fits) AS raw_price,
        any_value(number) FILTER (key = 'living_area') AS living_area,
        any_value(found) FILTER (key = 'living_area') AS area_type,
        any_value(text) FILTER (key = 'property_type' AND fits) AS property_type,
        any_value(text) FILTER (key = 'municipality' AND fits) AS municipality,
        any_value(text) FILTER (key = 'scraping_date' AND fits) AS scraping_date,
        CASE WHEN bool_or(found IN ('absent', 'null')) THEN 'missing_field'
            WHEN NOT bool_and(fits) THEN 'wrong_type' END AS fault
    FROM fields GROUP BY line_id
),
records AS (SELECT * FROM decoded JOIN lines USING (line_id) WHERE fault IS NULL),
{CONVERSION_CTES},
outcomes AS (
    SELECT lines.*,
        if(area_type IS NULL, 'malformed_json', coalesce(fault, reject_reason)) AS reject_reason
    FROM lines
    LEFT JOIN decoded USING (line_id)
    LEFT JOIN (SELECT line_id, reject_reason FROM labelled) USING (line_id)
)"""

# Staged rows with all required fields and positive measures.
LOADABLE_CTE = f"""
loadable AS (
    SELECT * FROM staged_listings
    WHERE id || scraping_date || property_type || municipality IS NOT NULL AND {MEASURES_POSITIVE}
)"""

# Stored listings that pass the business filter, and the subset with a valid date.
FILTERED_CTES = f"""
passing AS (SELECT *, {CALENDAR_DATE} AS day FROM stored_listings WHERE {PASSES_FILTER}),
passing_dated AS (SELECT * FROM passing WHERE day IS NOT NULL)"""

# Listings added, removed or changed between "old" and "new".
DIFF_QUERY = """
SELECT coalesce(o.id, n.id) AS id,
    if(o.id IS NULL, 'added', if(n.id IS NULL, 'removed', 'changed')) AS change,
    nullif(concat_ws(',',
        if(o.scraping_date <> n.scraping_date, 'scraping_date', NULL),
        if(o.property_type <> n.property_type, 'property_type', NULL),
        if(o.municipality <> n.municipality, 'municipality', NULL),
        if(o.price <> n.price, 'price', NULL),
        if(o.living_area <> n.living_area, 'living_area', NULL),
        if(o.price_per_square_meter <> n.price_per_square_meter, 'price_per_square_meter', NULL)
    ), '') AS changed_columns,
    o.price AS old_price, n.price AS new_price
FROM old o FULL JOIN new n ON o.id = n.id
WHERE change <> 'changed' OR changed_columns IS NOT NULL"""
