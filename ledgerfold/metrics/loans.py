"""Loan metrics: age, terms and the fraction of instalments due so far."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, least, try_divide, when

from ledgerfold.metrics.rules import CURRENT_RULES, MetricRules
from ledgerfold.operators.snapshots import expand_to_dates

# An instalment is due every 30 days.
DAYS_PER_INSTALMENT = 30


def compute_loan_features(
    loans: DataFrame, dates: Sequence[date], rules: MetricRules = CURRENT_RULES
) -> DataFrame:
    """Compute the five features per loan and date from the typed loans table, without a shuffle.

    The instalment ratio is 0 for a zero term, negative before the start date, and null if the start date or term is
    unknown. ``least`` alone would skip that null and make the loan look fully paid.
    """
    age_days = datediff("feature_date", "start_date")
    term_months = col("duration")
    instalments_due = when(
        age_days.isNotNull(), least(age_days / DAYS_PER_INSTALMENT, term_months)
    )
    return expand_to_dates(rules.seen_from(loans, "start_date"), dates).select(
        "loan_id",
        "feature_date",
        age_days.alias("loan_age_days"),
        col("amount").alias("loan_amount"),
        term_months.alias("loan_duration_months"),
        col("payments").alias("loan_monthly_payment_amount"),
        when(term_months == 0, 0.0)
        .otherwise(try_divide(instalments_due, term_months))
        .alias("loan_paid_installment_ratio"),
    )
