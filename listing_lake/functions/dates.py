"""Parse and normalize scraping dates, which are stored as unvalidated strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.text import strip_whitespace

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Alternative date formats used by scrapers, for the years 2000-2099.
_YEAR_FIRST_PATTERN = r"\A20(\d\d)-(\d\d?)-(\d\d?)(?:[T ]\d\d:\d\d(?::\d\d)?)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)[./](\d\d?)[./](?:20)?(\d\d)\z"


def normalize_date(text: Column) -> Column:
    """Convert ``YYYYMMDD`` (any 8-character string) to ``YYYY-MM-DD``; leave others unchanged."""
    hyphenated = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(F.length(text) == 8, hyphenated).otherwise(text)


def calendar_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def likely_date(text: Column) -> Column:
    """Leniently parse a date such as ``2021-2-7``, ``2021-02-07T10:16`` or ``07.02.21``."""
    text = strip_whitespace(text)
    return (
        F.when(
            text.rlike(_YEAR_FIRST_PATTERN),
            F.regexp_replace(text, _YEAR_FIRST_PATTERN, "20$1-$2-$3"),
        )
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_PATTERN, "20$3-$2-$1"),
        )
        .try_cast("date")
    )


def month_index(date: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month_index(index: Column) -> Column:
    """Format a ``month_index`` as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.floor(index / 12), F.pmod(index, 12) + 1)
