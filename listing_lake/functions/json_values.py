"""Strict, type-aware parsing of one JSON object per line with Spark's built-in ``from_json``.

By default, ``from_json`` cannot distinguish ``"12"`` from ``12`` in a string field and ignores
trailing content after the first object. Two preprocessing steps fix both in a single parse:

* A space is inserted after every unescaped quote. It has no effect after a closing quote, and tags
  the string after an opening quote. In the resulting *tagged values*, JSON strings start with a
  space, and all other values are represented by their JSON text.
* An untagged sentinel key is inserted before the final brace. The parser only reaches it if that
  brace closes the first object. Input keys are all tagged, so they cannot collide with it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.text import strip_whitespace

_STRING_TAG = " "
_END_SENTINEL_KEY = "reached_end"
_CORRUPT_RECORD_KEY = "syntax_error"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_KEY,
}

_EMPTY_OBJECT_PATTERN = r"\A\{[ \t\r\n]*\}\z"
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\z"
)


def strip_line(line: Column) -> Column:
    """Strip surrounding whitespace, skipping the regex in the common case of an unpadded line."""
    is_unpadded = line.startswith("{") & line.endswith("}")
    # Stripping would replace invalid UTF-8 bytes and hide the encoding error.
    return F.when(is_unpadded | ~F.is_valid_utf8(line), line).otherwise(
        strip_whitespace(line)
    )


def parse_object(line: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse the given top-level keys from a stripped line, or all keys (slower) if omitted."""
    if keys is None:
        members_type = "map<string, string>"
    else:
        fields = (
            f"`{name}` string"
            for name in (_END_SENTINEL_KEY, *(_STRING_TAG + key for key in keys))
        )
        members_type = f"struct<{', '.join(fields)}>"
    unclosed_json = _tag_strings(_slice_bytes(line, 1, F.octet_length(line) - 1))
    wrapped_json = F.concat(
        F.lit('{"members":'), unclosed_json, F.lit(f',"{_END_SENTINEL_KEY}":""}}}}')
    )
    schema = f"members {members_type}, {_CORRUPT_RECORD_KEY} string"
    return F.from_json(
        F.when(line.endswith("}"), wrapped_json), schema, _PARSER_OPTIONS
    )


def is_valid_json_object(line: Column, parsed: Column) -> Column:
    """Check whether the stripped line is exactly one strict JSON object in UTF-8. Never null.

    ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as numbers.
    """
    is_complete = F.isnotnull(parsed["members"][_END_SENTINEL_KEY]) & F.isnull(
        parsed[_CORRUPT_RECORD_KEY]
    )
    is_strict = F.is_valid_utf8(line) & ~_has_unsupported_infinity(line)
    return F.when(is_complete, is_strict).otherwise(line.rlike(_EMPTY_OBJECT_PATTERN))


def get_member(parsed: Column, key: str) -> Column:
    """Return the last tagged value for a parsed key, or null if it is missing or JSON null."""
    return parsed["members"][_STRING_TAG + key]


def get_all_members(parsed: Column) -> tuple[Column, Column]:
    """Return the keys and tagged values of an object parsed with all its keys.

    Both arrays are reversed, so the first match for a duplicate key is its last occurrence, which
    takes precedence. Both are null for an empty object.
    """
    keys, values = (
        F.slice(F.reverse(entries), 2, F.size(entries))
        for entries in (F.map_keys(parsed["members"]), F.map_values(parsed["members"]))
    )
    return F.transform(keys, as_text), values


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: null, string, object, array, boolean or number."""
    return (
        F.when(F.isnull(value), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return the decoded text of a tagged JSON string, or null for other types."""
    return F.when(
        value.startswith(_STRING_TAG), _slice_bytes(value, 2, F.octet_length(value))
    )


def as_number(value: Column) -> Column:
    """Return a tagged JSON number as a double, or null for other types."""
    # Spark serializes NaN and infinite values with quotes.
    return F.when(
        ~value.startswith(_STRING_TAG), F.replace(value, F.lit('"')).try_cast("double")
    )


def coerce_number(value: Column) -> Column:
    """Like ``as_number``, but also convert booleans to 1 or 0 and parse numeric strings."""
    text = strip_whitespace(value)
    # A signed NaN is the only string that matches the pattern but fails the cast.
    parsed_number = F.coalesce(text.try_cast("double"), F.lit(float("nan")))
    return (
        F.when(
            value.startswith(_STRING_TAG),
            F.when(text.rlike(_NUMBER_PATTERN), parsed_number),
        )
        .when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .otherwise(as_number(value))
    )


def _tag_strings(line: Column) -> Column:
    all_quotes_tagged = F.replace(line, F.lit('"'), F.lit('"' + _STRING_TAG))
    return F.replace(all_quotes_tagged, F.lit('\\"' + _STRING_TAG), F.lit('\\"'))


def _slice_bytes(text: Column, start: int, length: Column) -> Column:
    """Slice by byte offset to trim ASCII characters without a character scan of the string."""
    return F.substring(text.cast("binary"), start, length).cast("string")


def _has_unsupported_infinity(line: Column) -> Column:
    """Check for unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark's parser accepts."""
    is_candidate = line.contains("INF") | line.contains("+Inf")
    return is_candidate & F.regexp_replace(line, _STRING_LITERAL_PATTERN, "").rlike(
        r"INF|\+Inf"
    )
