"""Column functions for birth numbers, which start with the date of birth as yyMMdd."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, floor, lpad, when

from ledgerfold.functions.dates import parse_day

# Two-digit years >= 54 map to 19yy, the month may be offset by 50, and ages use a 365.25-day year.
BIRTH_PIVOT = 54
MONTH_OFFSET = 50
DAYS_PER_YEAR = 365.25


def has_month_offset(birth_number: Column) -> Column:
    """Return whether the birth number starts with six digits whose month includes ``MONTH_OFFSET``."""
    return birth_number.rlike(r"\A[0-9]{2}[56][0-9]{3}")


def birth_date(
    birth_number: Column, pivot: int = BIRTH_PIVOT, raised_months: bool = False
) -> Column:
    """Parse the first six characters as a date, returning null if invalid.

    Months that include ``MONTH_OFFSET`` are only accepted if ``raised_months`` is set.
    """
    digits = birth_number.substr(1, 6)
    if raised_months:
        normalized_digits = lpad(
            (digits.try_cast("int") - MONTH_OFFSET * 100).cast("string"), 6, "0"
        )
        digits = when(has_month_offset(birth_number), normalized_digits).otherwise(
            digits
        )
    return parse_day(digits, pivot)


def age_years(date_of_birth: Column | str, as_of: Column | str) -> Column:
    """Return the age in whole 365.25-day years, negative if the date of birth is after ``as_of``."""
    return floor(datediff(as_of, date_of_birth) / DAYS_PER_YEAR)
