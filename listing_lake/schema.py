"""Column names and schemas for scraped records and stored listings."""

UNIT_PRICE = "price_per_square_meter"

# The six required scraper fields. All except living_area are strings.
SCRAPED_FIELDS = (
    "id",
    "raw_price",
    "living_area",
    "property_type",
    "municipality",
    "scraping_date",
)
SCRAPED_TEXT_FIELDS = tuple(field for field in SCRAPED_FIELDS if field != "living_area")

# A decoded record: its unique sequence number in the feed, the scraped fields and its feed date.
RAW_SCHEMA = (
    "seq bigint, id string, raw_price string, living_area double, property_type string, "
    "municipality string, scraping_date string, feed_date date"
)

# The seven stored columns: four strings followed by three numeric measures.
MEASURE_COLUMNS = ("price", "living_area", UNIT_PRICE)
LISTING_COLUMNS = (
    "id",
    "scraping_date",
    "property_type",
    "municipality",
    *MEASURE_COLUMNS,
)
LISTING_VALUE_COLUMNS = tuple(column for column in LISTING_COLUMNS if column != "id")
LISTING_SCHEMA = ", ".join(
    f"{column} {'double' if column in MEASURE_COLUMNS else 'string'}"
    for column in LISTING_COLUMNS
)

# Prices are only comparable within a market: one property type in one municipality.
MARKET_KEYS = ("municipality", "property_type")
