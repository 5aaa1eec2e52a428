"""Reporting calendar for the predefined queries. The underlying jobs accept arbitrary dates."""

from datetime import date

from ledgerfold.days import month_starts

AS_OF = date(2026, 1, 1)
REPORT_YEAR = 2025
HISTORY_START = date(2025, 2, 1)
MONTHLY_SNAPSHOTS = month_starts(HISTORY_START, AS_OF)
