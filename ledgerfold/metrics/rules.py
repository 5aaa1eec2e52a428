"""Configurable business rules for the metric tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerfold.functions.births import BIRTH_PIVOT
from ledgerfold.functions.codes import ACTIVE_STATUSES
from ledgerfold.operators.snapshots import with_valid_from


@dataclass(frozen=True)
class MetricRules:
    """Options that control how the source tables are interpreted.

    Attributes:
        hide_later: Exclude accounts, cards and loans created after the feature date, as backfills require.
            Rows with an unknown date are always included.
        hide_unposted: Include only transactions posted by the end of the feature date, for point-in-time results.
        birth_pivot: The first two-digit birth year that belongs to the 1900s.
        raised_birth_months: Derive an age from birth numbers whose month is offset by 50, instead of returning null.
        active_statuses: The loan statuses that count towards a customer's debt.
    """

    hide_later: bool = False
    hide_unposted: bool = False
    birth_pivot: int = BIRTH_PIVOT
    raised_birth_months: bool = False
    active_statuses: tuple[str, ...] = ACTIVE_STATUSES

    def seen_from(self, df: DataFrame, date_col: str) -> DataFrame:
        """Mark rows as valid from ``date_col`` if ``hide_later`` is set; otherwise return them unchanged."""
        return with_valid_from(df, date_col) if self.hide_later else df


CURRENT_RULES = MetricRules()
HISTORICAL_RULES = MetricRules(hide_later=True)
