"""A daily feature represented as validity intervals (SCD Type 2) instead of one snapshot per day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lead,
    lit,
    stack,
)

from ledgerfold.metrics.activity import ACCOUNT_DAY_KEYS, WINDOW_DAYS
from ledgerfold.operators.relational import union_all
from ledgerfold.operators.sizing import repartition_for_row_count
from ledgerfold.sources.bank import Bank


def compute_txn_count_periods(
    bank: Bank, start_date: date, end_date: date
) -> DataFrame:
    """Split the inclusive date range into maximal intervals of constant 30-day transaction count per account.

    The count changes only when a transaction enters or leaves the window. Intervals are derived from a running
    sum of those deltas, at most one per day, without building daily snapshots. Transactions are counted eagerly
    to choose the partition count for shuffling the daily counts before they are converted to deltas.
    """
    ledger = bank.ledger((start_date - timedelta(WINDOW_DAYS), end_date))
    # Seed every account in the accounts table, so it has an interval from the start date even without activity.
    seed_rows = bank.accounts.select(
        "account_id", lit(0).alias("count"), lit(True).alias("listed")
    )
    daily_counts = repartition_for_row_count(
        union_all(ledger.groupBy(*ACCOUNT_DAY_KEYS).count(), seed_rows),
        "account_id",
        ledger.count(),
    )
    # Seed rows have a null date, so they enter the window on the start date and never leave it.
    entry_date = greatest("trans_date", lit(start_date))
    exit_date = date_add("trans_date", WINDOW_DAYS + 1)
    deltas = stack(lit(2), entry_date, col("count"), exit_date, -col("count")).alias(
        "valid_from", "step"
    )
    changes = (
        daily_counts.select("account_id", "listed", deltas)
        .filter(col("valid_from") <= end_date)
        .groupBy("account_id", "valid_from")
        .agg(F.sum("step").alias("step"), F.max("listed").alias("listed"))
        .filter(col("listed") | (col("step") != 0))
    )
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    periods = changes.select(
        "account_id",
        "valid_from",
        coalesce(
            date_sub(lead("valid_from").over(account_window), 1), lit(end_date)
        ).alias("valid_to"),
        F.sum("step").over(account_window).alias("account_txn_count_30d"),
        F.max("listed").over(account_window).alias("listed"),
    )
    return periods.filter("listed").drop("listed")
