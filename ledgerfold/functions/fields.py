"""Split semicolon-delimited lines into fields and strictly parse them as typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract_all, trim, when

from ledgerfold.functions.dates import is_valid_timestamp, parse_day, parse_instant

SEPARATOR = ";"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# Matches one field and its trailing separator; the group captures the field without its enclosing quotes.
_FIELD_PATTERN = '"?((?<=")[^"]*+(?=";)|[^;]*+)"?;'


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces. Anything else, even a single tab, counts as data."""
    return trim(line) == ""


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Separators inside quotes are preserved."""
    return regexp_extract_all(concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN), 1)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a string as the given Spark type, returning null if it is empty or malformed.

    This is stricter than a cast, which would also accept padded numbers, exponents, NaN and Infinity.
    """
    if dtype == "string":
        return nullif(text, lit(""))
    if dtype == "date":
        return parse_day(text)
    if dtype == "timestamp":
        return parse_instant(text)
    return when(
        text.rlike(_DECIMAL_PATTERN if dtype == "double" else _INTEGER_PATTERN),
        text.try_cast(dtype),
    )


def narrowest_type(text: Column) -> Column:
    """Return the first of 'int', 'bigint', 'double', 'timestamp' and 'string' that can represent the text."""
    integer_value = parse_field(text, "bigint")
    return (
        when(integer_value.between(-(2**31), 2**31 - 1), "int")
        .when(
            text.rlike(_DECIMAL_PATTERN),
            when(integer_value.isNull(), "double").otherwise("bigint"),
        )
        .when(is_valid_timestamp(text), "timestamp")
        .otherwise("string")
    )
