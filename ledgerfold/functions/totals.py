"""Feature aggregates that return 0 instead of null when there are no values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, rint, signum, try_divide, when, zeroifnull


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``condition``. Returns 0 if there are none."""
    if condition is not None:
        value = when(condition, col(value) if isinstance(value, str) else value)
    return zeroifnull(F.sum(value))


def totals(*column_names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up pre-aggregated sums or counts."""
    return [total(name).alias(name) for name in column_names]


def pooled_mean(sum_column: str, count_column: str) -> Column:
    """Compute the mean from partial sums and counts, avoiding a biased mean of means. Returns 0 for no values."""
    return zeroifnull(try_divide(F.sum(sum_column), F.sum(count_column)))


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents to remove floating-point error. Adding 0 normalizes negative zero."""
    return rint(amount * 100) / 100 + 0.0


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, which can be summed without floating-point error."""
    return rint(amount * 100).try_cast("decimal(28, 0)")


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform to compress amounts that span orders of magnitude."""
    return signum(value) * log1p(F.abs(value))
