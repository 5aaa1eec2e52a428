"""Helpers for building lists and ranges of job run dates."""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

# Start and end date, both inclusive.
DateRange = tuple[date, date]

# A filter with this many ranges is still cheap to plan and to push down.
MAX_RANGES = 32


def every_day(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def month_starts(first: date, last: date) -> list[date]:
    """Return every month start date from ``first`` to ``last``, inclusive."""
    return [day for day in every_day(first, last) if day.day == 1]


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def year_range(year: int) -> DateRange:
    """Return the date range of a calendar year."""
    return date(year, 1, 1), date(year, 12, 31)


def merge_trailing_ranges(dates: Iterable[date], days: int) -> list[DateRange]:
    """Return the fewest ranges that cover each date and its lookback window of ``days`` days."""
    ranges: list[DateRange] = []
    for end in sorted(dates):
        start = end - timedelta(days)
        if ranges and start <= ranges[-1][1] + timedelta(1):
            start = ranges.pop()[0]
        ranges.append((start, end))
    return ranges


def compute_covering_ranges(
    days: Iterable[int], before: int, after: int
) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges covering each day number, padded by ``before`` and ``after`` days.

    If there are too many gaps to exclude them all, only the widest are excluded.
    """
    days = sorted(days)
    gaps = [(day + after, next_day - before) for day, next_day in pairwise(days)]
    gaps = [
        (prev_end, next_start)
        for prev_end, next_start in gaps
        if next_start > prev_end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = (
        [
            days[0] - before,
            *(bound for gap in widest_gaps for bound in gap),
            days[-1] + after,
        ]
        if days
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))
