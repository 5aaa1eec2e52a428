"""Daily and trailing-window account aggregates used to build the transaction features.

The ledger is first aggregated to one row per account and day. This combines rows map-side before the shuffle
and limits skew: even the busiest account has at most one row per calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    greatest,
    lit,
    max_by,
    unix_date,
    when,
    zeroifnull,
)

from ledgerfold.days import merge_trailing_ranges
from ledgerfold.functions.codes import has_purpose, is_credit, is_debit
from ledgerfold.functions.dates import utc_day
from ledgerfold.functions.totals import total, totals
from ledgerfold.operators.relational import filter_not_null, union_all
from ledgerfold.operators.sizing import repartition_for_row_count
from ledgerfold.operators.snapshots import (
    with_validity_window,
    expand_to_dates,
    repartition_and_expand_to_dates,
)
from ledgerfold.sources.bank import Bank

# A "30d" feature covers the feature date and the preceding 30 days, or 31 calendar days in total.
WINDOW_DAYS = 30

ACCOUNT_DAY_KEYS = ("account_id", "trans_date")
# Transaction metrics that are additive across days, accounts and ingestion batches.
FLOW_METRICS = (
    "txn_count",
    "amount_count",
    "amount_sum",
    "credit_amount",
    "debit_amount",
    "salary_inflow",
)


def flow_value_exprs() -> dict[str, Column]:
    """Return the per-transaction expression for each of ``FLOW_METRICS``. Salary inflow ignores transaction type."""
    amount = col("amount")
    return {
        "txn_count": lit(1),
        "amount_count": amount.isNotNull().cast("int"),
        "amount_sum": amount,
        "credit_amount": when(is_credit(), amount),
        "debit_amount": when(is_debit(), amount),
        "salary_inflow": when(has_purpose("SALARY"), amount),
    }


def flow_agg_exprs(*metrics: str) -> list[Column]:
    """Return expressions that aggregate the given ``FLOW_METRICS`` over transactions."""
    value_exprs = flow_value_exprs()
    return [total(value_exprs[name]).alias(name) for name in metrics]


def closing_balance_agg_exprs(
    id_col: str = "trans_id", balance_col: str = "balance"
) -> list[Column]:
    """Return aggregate expressions for the highest transaction id and its balance, even if that balance is null."""
    return [
        F.max(id_col).alias("closing_trans_id"),
        max_by(balance_col, id_col).alias("closing_balance"),
    ]


def get_transactions_in_windows(
    bank: Bank, dates: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the transactions in the trailing window of any of the given dates."""
    return bank.ledger(*merge_trailing_ranges(dates, window_days))


def account_days(ledger: DataFrame, metrics: Sequence[str] = FLOW_METRICS) -> DataFrame:
    """Aggregate flow metrics and the closing balance (at the highest ``trans_id``) per account and transaction date."""
    return ledger.groupBy(*ACCOUNT_DAY_KEYS).agg(
        *flow_agg_exprs(*metrics), *closing_balance_agg_exprs()
    )


def get_account_days_for_dates(ledger: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the ``account_days`` aggregates needed for the given snapshot dates.

    With multiple dates, the windows can cover most of the ledger, and map-side aggregation would hold nearly one
    group per input row. In that case the rows are counted eagerly and repartitioned first, which still distributes
    a high-volume account across partitions by day.
    """
    return account_days(
        repartition_for_row_count(ledger, ACCOUNT_DAY_KEYS, ledger.count())
        if len(dates) > 1
        else ledger
    )


def combine_account_days(partial_aggs: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial account-day aggregates from separate batches, also grouping by any ``extra_keys``."""
    metrics = [name for name in FLOW_METRICS if name in partial_aggs.columns]
    closing_exprs = closing_balance_agg_exprs("closing_trans_id", "closing_balance")
    return partial_aggs.groupBy(*ACCOUNT_DAY_KEYS, *extra_keys).agg(
        *totals(*metrics), *closing_exprs
    )


def get_point_in_time_account_days(
    ledger: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the account-days in each ``feature_date`` window, using only transactions posted on or before that date."""
    posted_txns = filter_not_null(ledger, "posted_at").withColumn(
        "known_from", greatest(utc_day("posted_at"), "trans_date")
    )
    partial_aggs = posted_txns.groupBy(*ACCOUNT_DAY_KEYS, "known_from").agg(
        *flow_agg_exprs(*FLOW_METRICS), *closing_balance_agg_exprs()
    )
    estimated_rows = round(ledger.count() * _avg_windows_per_day(dates))
    expanded_df = expand_to_dates(
        repartition_for_row_count(
            with_validity_window(partial_aggs, "trans_date", WINDOW_DAYS),
            "account_id",
            estimated_rows,
        ),
        dates,
    )
    return combine_account_days(
        expanded_df.filter(col("known_from") <= col("feature_date")), "feature_date"
    )


def expand_to_windows(
    daily_df: DataFrame,
    other_facts: DataFrame,
    dates: Sequence[date],
    accounts: DataFrame,
) -> DataFrame:
    """Expand account-days to each date whose window contains them, and other facts to the dates they are valid on.

    Both inputs must have a bounded number of rows per account. They are repartitioned by account before expansion,
    so shuffle size doesn't grow with the number of dates and grouping the result needs no further shuffle.
    ``accounts`` is used only to choose the partition count.
    """
    facts = union_all(
        with_validity_window(daily_df, "trans_date", WINDOW_DAYS), other_facts
    )
    return repartition_and_expand_to_dates(
        facts.repartition("account_id"), dates, "account_id", accounts
    )


def aggregate_account_windows(
    accounts: DataFrame, daily_df: DataFrame, dates: Sequence[date], *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``daily_df`` over each date's trailing window, returning one row per account and ``feature_date``."""
    facts = expand_to_windows(
        daily_df,
        accounts.select("account_id", lit(True).alias("listed")),
        dates,
        accounts,
    )
    aggregated_df = facts.groupBy("account_id", "feature_date").agg(
        F.max("listed").alias("listed"), *agg_exprs
    )
    return aggregated_df.filter("listed").drop("listed")


def trailing_window_spec() -> WindowSpec:
    """Return the per-account trailing window spec for a table of account-days."""
    account_window = Window.partitionBy("account_id").orderBy(unix_date("trans_date"))
    return account_window.rangeBetween(-WINDOW_DAYS, Window.currentRow)


def compute_activity_history(bank: Bank) -> DataFrame:
    """Compute the three 30-day account features as of the end of each day on which the account had a transaction.

    Daily values are complete only once the day ends, so their ``feature_date`` is the following day.
    """
    window = trailing_window_spec()
    return account_days(bank.ledger(), ["txn_count", "amount_sum"]).select(
        "account_id",
        date_add("trans_date", 1).alias("feature_date"),
        F.sum("txn_count").over(window).alias("account_txn_count_30d"),
        F.sum("amount_sum").over(window).alias("account_txn_amount_sum_30d"),
        zeroifnull(avg("closing_balance").over(window)).alias(
            "account_avg_balance_30d"
        ),
    )


def compute_transaction_counts(bank: Bank, dates: Sequence[date]) -> DataFrame:
    """Compute each account's 30-day transaction count for the given dates."""
    daily_df = (
        get_transactions_in_windows(bank, dates).groupBy(*ACCOUNT_DAY_KEYS).count()
    )
    return aggregate_account_windows(
        bank.accounts, daily_df, dates, total("count").alias("account_txn_count_30d")
    )


def compute_max_debits(bank: Bank, dates: Sequence[date]) -> DataFrame:
    """Compute each account's largest debit in each date's 30-day window, or 0 if it has none."""
    daily_df = (
        get_transactions_in_windows(bank, dates)
        .filter(is_debit())
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(F.max("amount").alias("amount"))
    )
    return aggregate_account_windows(
        bank.accounts,
        daily_df,
        dates,
        zeroifnull(F.max("amount")).alias("account_max_debit_30d"),
    )


def _avg_windows_per_day(dates: Sequence[date]) -> float:
    """Return the average number of trailing windows containing a day, over days covered by at least one."""
    covered_days = sum(
        (end - start).days + 1
        for start, end in merge_trailing_ranges(dates, WINDOW_DAYS)
    )
    return len(dates) * (WINDOW_DAYS + 1) / max(covered_days, 1)
