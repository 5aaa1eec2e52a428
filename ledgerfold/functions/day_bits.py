"""Sets of days stored as bitmaps of 64-bit words. Day 0 is the least significant bit of word 0.

Distinct counts of days or active clients are not additive across accounts, but bitmaps can be merged with
``bit_or``. A year fits into six words, so these counts need only one small row per account and remain exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit, shiftleft, when

DAYS_PER_WORD = 64


def bitmap_column_names(num_days: int) -> list[str]:
    """Return one column name for each word needed to store days 0 to ``num_days`` - 1."""
    return [f"days_{word_index}" for word_index in range(-(-num_days // DAYS_PER_WORD))]


def day_range_mask(start_day: Column, word_index: int, num_days: int = 1) -> Column:
    """Return one word of the bitmap for ``num_days`` consecutive days starting at ``start_day``."""
    if not 0 < num_days < DAYS_PER_WORD:
        raise ValueError(
            f"A run of days must be 1 to {DAYS_PER_WORD - 1} long, not {num_days}"
        )
    mask = lit(2**num_days - 1).cast("bigint")
    offset = start_day - word_index * DAYS_PER_WORD
    return (
        when(
            offset.between(0, DAYS_PER_WORD - 1),
            call_function("shiftleft", mask, offset),
        )
        .when(
            offset.between(1 - num_days, -1), call_function("shiftright", mask, -offset)
        )
        .otherwise(0)
    )


def count_set_days(bitmap_columns: Sequence[str], last_day: int) -> Column:
    """Count the bits set for days 0 to ``last_day``, inclusive."""
    num_full_words, last_bit = divmod(last_day, DAYS_PER_WORD)
    partial_word = shiftleft(
        bitmap_columns[num_full_words], DAYS_PER_WORD - 1 - last_bit
    )
    return sum(
        map(bit_count, bitmap_columns[:num_full_words]), bit_count(partial_word)
    ).cast("bigint")
