"""Date-range joins for data that is pre-aggregated to a few rows per key and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_date

from ledgerfold.operators.relational import filter_not_null, union_all


def aggregate_after_day(
    probe_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    """For each distinct key and date in ``probe_df``, aggregate that key's ``daily_df`` rows with later dates.

    ``daily_df`` has one row per key and day, so the number of days bounds each window partition regardless of skew.
    """
    probe_keys = (
        filter_not_null(probe_df, *keys, date_col)
        .select(*keys, date_col)
        .distinct()
        .withColumn("_probed", lit(True))
    )
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = union_all(probe_keys, daily_df).withColumns(
        {name: expr.over(later_days_window) for name, expr in agg_exprs.items()}
    )
    return timeline.filter("_probed").select(*keys, date_col, *agg_exprs)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    date_col: str,
    bound_cols: tuple[str, str],
    bin_days: int,
) -> DataFrame:
    """Join each point to the ranges with the same key that contain its date, with inclusive bounds.

    Dates are bucketed into bins that become part of the join key, so a point is compared only with ranges
    that overlap its bin. Set ``bin_days`` close to the typical range length for best performance.
    """
    start, end = map(col, bound_cols)

    def to_bin(column: Column) -> Column:
        return floor(unix_date(column) / bin_days)

    binned_ranges = ranges.filter(start <= end).withColumn(
        "_bin", explode(sequence(to_bin(start), to_bin(end)))
    )
    joined_df = points.withColumn("_bin", to_bin(col(date_col))).join(
        binned_ranges, [key, "_bin"]
    )
    return joined_df.filter(col(date_col).between(start, end)).drop("_bin")
