"""Parsing of the bank's date and timestamp formats, and date arithmetic in UTC."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
TIME_TYPES = ("date", "timestamp", "timestamp_ntz")

# The bank formats dates as yyMMdd and timestamps as yyMMdd HH:mm:ss. These patterns match only valid dates and times.
_DAYS_1_TO_28_PATTERN = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
_MONTH_END_PATTERN = "(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = "[02468][048]|[13579][26]"
_DATE_PATTERN = f"(?:[0-9][0-9](?:{_DAYS_1_TO_28_PATTERN}|{_MONTH_END_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229)"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_valid_date(text: Column) -> Column:
    """Return whether the entire string is a valid yyMMdd date."""
    return text.rlike(rf"\A{_DATE_PATTERN}\z")


def is_valid_timestamp(text: Column) -> Column:
    """Return whether the entire string is a valid yyMMdd HH:mm:ss timestamp."""
    return text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")


def parse_day(text: Column, pivot: int | None = None) -> Column:
    """Parse a yyMMdd string as a date, returning null if invalid. Years map to 20yy, or to 19yy if >= ``pivot``."""
    return when(is_valid_date(text), parse_date_unchecked(text, pivot))


def parse_date_unchecked(text: Column, pivot: int | None = None) -> Column:
    """Parse a string known to pass ``is_valid_date``. Invalid strings yield an arbitrary date or null, not an error.

    This runs for every ledger row, so it uses arithmetic, which is several times faster than ``try_to_date``.
    """
    if pivot is not None and not 1 <= pivot <= 99:
        raise ValueError(f"The century pivot must lie between 1 and 99, not {pivot}")
    date_int = text.try_cast("int")
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    if pivot is not None:
        year = when(year >= pivot, year - 100).otherwise(year)
    return date_add(add_months(lit(date(2000, 1, 1)), year * 12 + month - 1), day - 1)


def parse_instant(text: Column) -> Column:
    """Parse a yyMMdd HH:mm:ss string as a UTC timestamp, returning null if invalid."""
    seconds_of_day = (
        _parse_two_digits(text, 8) * 3600
        + _parse_two_digits(text, 11) * 60
        + _parse_two_digits(text, 14)
    )
    day = parse_date_unchecked(text.substr(1, 6))
    return when(
        is_valid_timestamp(text),
        timestamp_seconds(_to_epoch_seconds(day) + seconds_of_day),
    )


def as_day(rows: DataFrame, name: str) -> Column:
    """Convert a column to a date based on its type. Dates are not parsed again, as that would null every value."""
    column = col(name)
    dtype = dict(rows.dtypes)[name]
    if dtype in ("date", "timestamp_ntz"):
        return column.cast("date")
    if dtype == "timestamp":
        return utc_day(column)
    if dtype in ("int", "bigint"):
        # Schema inference reads yyMMdd as an integer, which drops the leading zeros for years 2000 to 2009.
        return parse_day(format_string("%06d", column))
    return parse_day(column)


def as_instant(rows: DataFrame, name: str) -> Column:
    """Convert a column to a timestamp. Dates and ``timestamp_ntz`` values are treated as UTC; strings are parsed."""
    column = col(name)
    dtype = dict(rows.dtypes)[name]
    if dtype == "timestamp":
        return column
    if dtype == "timestamp_ntz":
        return concat(column.cast("string"), lit("Z")).cast("timestamp")
    if dtype == "date":
        return utc_midnight(column)
    return parse_instant(column)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_seconds(_to_epoch_seconds(day))


def collect_epoch_days(timestamp: Column | str) -> Column:
    """Aggregate timestamps into their distinct UTC epoch days. The result size is bounded by the date range."""
    return collect_set(unix_date(utc_day(timestamp)))


def epoch_day_bounds(start_day: int, end_day: int) -> tuple[Column, Column]:
    """Return the first and last timestamps of an inclusive range of epoch days."""
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    return timestamp_micros(lit(start_day * micros_per_day)), timestamp_micros(
        lit((end_day + 1) * micros_per_day - 1)
    )


def in_any_range(
    value: Column, ranges: Iterable[tuple[Column | None, Column]]
) -> Column:
    """Return whether a value is in any of the inclusive ranges. A start of ``None`` means no lower bound."""
    conditions = (
        value <= end if start is None else value.between(start, end)
        for start, end in ranges
    )
    return reduce(or_, conditions, lit(False))


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def to_utc_datetime(value: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime for comparison with timestamp columns.

    Dates map to midnight, and naive datetimes are treated as UTC.
    """
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds for use with ``unix_micros``. Intervals would vary in length across DST."""
    return duration // timedelta(microseconds=1)


def _parse_two_digits(text: Column, position: int) -> Column:
    return text.substr(position, 2).try_cast("int")


def _to_epoch_seconds(day: Column | str) -> Column:
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY
