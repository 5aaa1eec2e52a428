"""Helpers for computing multiple snapshot dates in one pass by giving each fact a validity range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, isnull, lit

from ledgerfold.operators.sizing import repartition_for_row_count


def with_valid_from(facts: DataFrame, date_col: str) -> DataFrame:
    """Mark each fact as valid from ``date_col`` onwards. Facts with a null date are valid on every date."""
    return facts.withColumn("_from", col(date_col))


def with_validity_window(facts: DataFrame, date_col: str, days: int) -> DataFrame:
    """Mark each fact as valid on its date and the following ``days`` days, for use in trailing windows."""
    return facts.withColumns(
        {"_from": col(date_col), "_through": date_add(date_col, days)}
    )


def expand_to_dates(facts: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Expand each fact to one row per ``feature_date`` in ``dates`` on which it is valid (all dates by default)."""
    if not dates:
        raise ValueError("At least one snapshot date is needed")
    dates = sorted(set(dates))
    expanded_df = facts.withColumn(
        "feature_date", lit(dates[0]) if len(dates) == 1 else explode(lit(dates))
    )
    if "_from" in facts.columns:
        expanded_df = expanded_df.filter(
            isnull("_from") | (col("_from") <= col("feature_date"))
        )
    if "_through" in facts.columns:
        expanded_df = expanded_df.filter(
            isnull("_through") | (col("_through") >= col("feature_date"))
        )
    return expanded_df.drop("_from", "_through")


def repartition_and_expand_to_dates(
    facts: DataFrame, dates: Sequence[date], key: str, entities: DataFrame
) -> DataFrame:
    """Apply ``expand_to_dates`` to facts that will then be grouped by ``key`` and date.

    ``entities`` should have about one row per key. With multiple dates, it is counted eagerly and the facts are
    repartitioned before expansion, so the number of groups per task does not grow with the entity or date count.
    """
    return expand_to_dates(
        (
            repartition_for_row_count(facts, key, entities.count() * len(dates))
            if len(dates) > 1
            else facts
        ),
        dates,
    )
