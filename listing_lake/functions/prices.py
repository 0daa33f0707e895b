"""Parse asking prices from free text such as ``645 000€/mo.``."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# With (?U), \d matches any Unicode decimal digit and \s any Unicode whitespace.
_DIGIT_PATTERN = r"(?U)\d"
_DIGIT_RUN_PATTERN = r"(?U)\d(?:[\d\s]*\d)?"
# An amount is a number in millions, or a full digit sequence with optional thousands groups.
_MILLIONS_PATTERN = r"\d++(?:[.,]\d++)?\s*+(?i:mio\b\.?|million\w*+)"
_AMOUNT_PATTERN = (
    rf"(?<!\d)(?:{_MILLIONS_PATTERN}|\d++(?:\s++\d++|[,.'’]\d{{3}}(?!\d))*+)"
)
_CENTS_PATTERN = r"(?:[.,]\d\d?)?"
_CURRENCY_PATTERN = r"(?:[€$£]|(?<!\p{L})(?i:chf|eur|euros?|fr|gbp|usd)(?!\p{L})\.?)"
# An amount or range of amounts with a currency marker or the Swiss ".-" suffix.
_MONEY_PATTERN = (
    rf"{_CURRENCY_PATTERN}\s*+{_AMOUNT_PATTERN}"
    rf"|{_AMOUNT_PATTERN}{_CENTS_PATTERN}(?:\s*+[-–]\s*+{_AMOUNT_PATTERN}{_CENTS_PATTERN})?\s*+(?:{_CURRENCY_PATTERN}|\.[-–])"
)


def extract_price_digits(text: Column) -> Column:
    """Extract the first digit sequence, which may span whitespace, and remove its ASCII spaces.

    Signs, separators and decimal points end the match, so ``1,250,000`` returns ``1``.
    """
    return F.replace(F.regexp_extract(text, _DIGIT_RUN_PATTERN, 0), F.lit(" "))


def extract_amount_text(text: Column) -> Column:
    """Extract the most likely price amount verbatim, or an empty string if there is none.

    Uses the first amount next to a currency marker, falling back to the first amount. For a range,
    returns the lower bound. Never truncates a digit sequence that ``extract_price_digits`` matches.
    """
    money_match = F.regexp_substr(text, F.lit(f"(?U){_MONEY_PATTERN}"))
    return F.regexp_extract(F.coalesce(money_match, text), f"(?U){_AMOUNT_PATTERN}", 0)


def normalize_amount(amount: Column) -> Column:
    """Convert ``extract_amount_text`` output (``1,250,000``, ``645'000``, ``1.25 Mio.``) to digits."""
    padded = F.regexp_replace(
        amount, r"(?U)\A(\d+)[.,]?(\d*)\s*[Mm].*", "$1;$2" + "\\0" * 6
    )
    return F.regexp_replace(padded, r"(?U);(\d{6})\d*|\D", "$1")


def parse_digits(digits: Column) -> Column:
    """Parse a string of Unicode decimal digits as a double; return null for any other input."""
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.cast("double")).when(
        digits.rlike(r"(?U)\A\d+\z"),
        F.translate(digits, *_build_digit_translation()).try_cast("double"),
    )


def price_error_reason(text: Column, price: Column) -> Column:
    """Return the reason price parsing failed, or null if it succeeded."""
    return (
        F.when(F.isnotnull(price), None)
        .when(F.isnull(text), "missing_field")
        .when(text.rlike(_DIGIT_PATTERN), "unparsable_price")
        .otherwise("no_price")
    )


def price_shape(text: Column) -> Column:
    """Replace each digit sequence with ``9`` and each letter sequence with ``a``."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{Nd}+", "9"), r"\p{L}+", "a")


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
