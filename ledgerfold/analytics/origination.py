"""Point-in-time account features as of just before loan origination, with no leakage of future data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    try_divide,
)

from ledgerfold.functions.codes import defaulted
from ledgerfold.functions.dates import utc_day
from ledgerfold.functions.totals import totals
from ledgerfold.metrics.activity import flow_agg_exprs
from ledgerfold.operators.ranges import range_join
from ledgerfold.operators.relational import filter_not_null, skew_join, union_all
from ledgerfold.sources.bank import Bank, deduplicate_transactions

LOOKBACK_DAYS = 90

_LOAN_START_KEYS = ["account_id", "start_date"]
_TURNOVER_COLUMNS = ["txn_count", "credit_amount", "debit_amount"]


def build_origination_features(
    bank: Bank, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return account turnover, minimum balance, tenure, prior loan count and outcome per loan with a start date."""
    return build_extended_origination_features(bank, lookback_days).select(
        "loan_id",
        "start_date",
        *_TURNOVER_COLUMNS,
        "min_balance",
        "account_tenure_days",
        "earlier_loans",
        "defaulted",
    )


def build_extended_origination_features(
    bank: Bank, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the origination features plus the loan terms, ``mean_balance`` and ``overdrawn_share``.

    Loans with the same account and start date share their history, so it is computed once per account and start date.
    """
    loans = filter_not_null(bank.loans, "start_date")
    loan_starts = (
        filter_not_null(loans, "account_id")
        .groupBy(_LOAN_START_KEYS)
        .agg(count("*").alias("loans"))
    )
    range_cols = ("visible_from", "visible_through")
    history = range_join(
        loan_starts.select(_LOAN_START_KEYS),
        _aggregate_point_in_time_totals(bank, loan_starts, lookback_days),
        *_LOAN_START_KEYS,
        range_cols,
        bin_days=lookback_days,
    )
    prior_window = (
        Window.partitionBy("account_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_start_date = (
        union_all(loan_starts, history)
        .groupBy(_LOAN_START_KEYS)
        .agg(
            *totals("loans", *_TURNOVER_COLUMNS),
            F.min("min_balance").alias("min_balance"),
            try_divide(F.sum("balance_sum"), F.sum("balances")).alias("mean_balance"),
            try_divide(F.sum("overdrawn"), F.sum("balances")).alias("overdrawn_share"),
        )
        .withColumn("earlier_loans", F.sum("loans").over(prior_window))
    )
    loans_with_account = loans.join(
        bank.accounts.select("account_id", "opened_date"), "account_id", "left"
    )
    return (
        skew_join(loans_with_account, per_start_date, _LOAN_START_KEYS)
        .fillna(0, [*_TURNOVER_COLUMNS, "earlier_loans"])
        .withColumns(
            {
                "account_tenure_days": datediff("start_date", "opened_date"),
                "defaulted": defaulted(),
            }
        )
    )


def _aggregate_point_in_time_totals(
    bank: Bank, loan_starts: DataFrame, lookback_days: int
) -> DataFrame:
    """Aggregate transactions by account and the range of loan start dates for which they are visible.

    A transaction is visible if dated and posted before the start date, and dated at most ``lookback_days`` before it.
    """
    # Most transactions fall outside every lookback window; filter them with one join before the expensive steps.
    date_bounds = loan_starts.groupBy("account_id").agg(
        date_sub(F.min("start_date"), lookback_days).alias("earliest"),
        F.max("start_date").alias("latest"),
    )
    candidate_txns = skew_join(
        bank.ledger(), date_bounds, ["account_id"], "inner"
    ).filter(col("trans_date").between(col("earliest"), col("latest")))
    visibility_exprs = {
        "visible_from": date_add(greatest("trans_date", utc_day("posted_at")), 1),
        "visible_through": date_add("trans_date", lookback_days),
    }
    deduped_txns = deduplicate_transactions(
        candidate_txns.withColumns(visibility_exprs),
        "account_id",
        *visibility_exprs,
        "type",
        "amount",
        "balance",
    )
    return deduped_txns.groupBy("account_id", *visibility_exprs).agg(
        *flow_agg_exprs(*_TURNOVER_COLUMNS),
        F.min("balance").alias("min_balance"),
        F.sum("balance").alias("balance_sum"),
        count("balance").alias("balances"),
        count_if(col("balance") < 0).alias("overdrawn"),
    )
