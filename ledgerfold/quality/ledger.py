"""Ledger checks: balance reconciliation and late-arriving transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, trunc, when

from ledgerfold.functions.codes import is_credit, is_debit
from ledgerfold.functions.dates import utc_day
from ledgerfold.functions.totals import round_to_cents, total
from ledgerfold.metrics.activity import WINDOW_DAYS
from ledgerfold.operators.relational import filter_not_null
from ledgerfold.operators.running import running_max, with_running_aggregates
from ledgerfold.sources.bank import Bank, deduplicate_transactions


def reconcile_balances(bank: Bank) -> DataFrame:
    """Return credits and debits whose balance differs from the previous balance plus the signed amount.

    Each account's entries are ordered by ``trans_id``. A mismatch indicates a missing or incorrect transaction.
    """
    transactions = filter_not_null(bank.transactions, "account_id")
    signed_amount = when(is_credit(), col("amount")).when(is_debit(), -col("amount"))
    lagged_df = with_running_aggregates(
        deduplicate_transactions(
            transactions, "account_id", "balance", signed_amount.alias("movement")
        ),
        ["account_id"],
        ["trans_id"],
        {"previous": running_max(struct("trans_id", "balance"))},
        include_current=False,
        sample_from=transactions,
    )
    expected_balance = round_to_cents(col("previous.balance") + col("movement"))
    return lagged_df.select(
        "trans_id",
        "account_id",
        col("previous.trans_id").alias("previous_trans_id"),
        "balance",
        expected_balance.alias("expected_balance"),
        round_to_cents(col("balance") - expected_balance).alias("gap"),
    ).filter(col("gap") != 0)


def compute_posting_delays(bank: Bank) -> DataFrame:
    """Summarize the delay in days between transaction date and posting date, per transaction month.

    The 99th percentile is exact. It is computed from a histogram of whole-day delays, which stays small.
    """
    delay = col("delay")
    delays_df = deduplicate_transactions(
        filter_not_null(bank.transactions, "trans_date"),
        trunc("trans_date", "month").alias("month"),
        datediff(utc_day("posted_at"), "trans_date").alias("delay"),
    )
    month_window = Window.partitionBy("month")
    covers_99_percent = (
        F.sum("count").over(month_window.orderBy("delay")) * 100
        >= F.sum("count").over(month_window) * 99
    )
    histogram = (
        delays_df.groupBy("month", "delay")
        .count()
        .withColumn("covers_99_percent", covers_99_percent)
    )
    return histogram.groupBy("month").agg(
        F.sum("count").alias("txn_count"),
        total("count", delay > 0).alias("late_count"),
        total("count", delay > WINDOW_DAYS).alias("beyond_window_count"),
        F.min(when(col("covers_99_percent"), delay)).alias("p99_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
