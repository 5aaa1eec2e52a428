"""Account balance features over time.

Window functions run over daily or monthly aggregates, so the date range bounds the size of each window partition.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from ledgerfold.functions.codes import is_active_loan, is_bank_initiated
from ledgerfold.functions.dates import month_index
from ledgerfold.functions.totals import total
from ledgerfold.metrics.activity import WINDOW_DAYS, account_days, flow_agg_exprs
from ledgerfold.operators.relational import (
    filter_not_null,
    aggregate_by_entity,
    union_all,
)
from ledgerfold.sources.bank import FIRST_DAY, Bank, deduplicate_transactions


def compute_closing_balances(bank: Bank) -> DataFrame:
    """Return the last transaction id, closing balance and transaction count per account and active day."""
    daily = account_days(
        deduplicate_transactions(bank.ledger(), "account_id", "trans_date", "balance"),
        ["txn_count"],
    )
    return daily.select(
        "account_id", "trans_date", "closing_trans_id", "closing_balance", "txn_count"
    )


def compute_forward_filled_balances(
    bank: Bank, as_of: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute balance statistics per account over the window, forward-filling days without transactions.

    Dates before the window are clamped to its first day. Each closing balance is weighted by the number of days
    it is in effect, which avoids generating rows for inactive days.
    """
    closing_balances = (
        filter_not_null(bank.ledger((FIRST_DAY, as_of)), "balance")
        .groupBy(
            "account_id",
            greatest("trans_date", lit(as_of - timedelta(window_days))).alias("since"),
        )
        .agg(max_by("balance", struct("trans_date", "trans_id")).alias("balance"))
    )
    next_date = lead("since").over(Window.partitionBy("account_id").orderBy("since"))
    intervals = closing_balances.withColumn(
        "days", datediff(coalesce(next_date, lit(as_of + timedelta(1))), "since")
    )
    balance_stats = intervals.groupBy("account_id").agg(
        total("days").cast("int").alias("known_days"),
        total("days", col("balance") < 0).cast("int").alias("overdrawn_days"),
        (F.sum(col("balance") * col("days")) / F.sum("days")).alias("avg_balance"),
        F.min("balance").alias("min_balance"),
    )
    all_accounts = bank.accounts.select("account_id").join(
        balance_stats, "account_id", "left"
    )
    return all_accounts.fillna(0, ["known_days", "overdrawn_days"])


def build_monthly_statements(bank: Bank) -> DataFrame:
    """Compute turnover and opening and closing balances for every month from an account's first to last transaction."""
    turnover_cols = ("txn_count", "credit_amount", "debit_amount")
    monthly = (
        deduplicate_transactions(
            bank.ledger(), "account_id", "trans_date", "type", "amount", "balance"
        )
        .groupBy("account_id", trunc("trans_date", "month").alias("month"))
        .agg(*flow_agg_exprs(*turnover_cols), _last_balance())
    )
    month_window = Window.partitionBy("account_id").orderBy("month")
    last_known_balance = last("last_balance", ignorenulls=True)
    forward_filled = monthly.withColumns(
        {
            "opening_balance": last_known_balance.over(
                month_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "closing_balance": last_known_balance.over(month_window),
            "empty_months": zeroifnull(
                month_index(lead("month").over(month_window)) - month_index("month") - 1
            ),
        }
    )
    # Fill gaps by exploding each active month into its own row plus one for each empty month that follows.
    has_transactions = col("offset") == 0
    return forward_filled.withColumn(
        "offset", explode(sequence(lit(0), "empty_months"))
    ).select(
        "account_id",
        add_months("month", "offset").alias("month"),
        *(
            when(has_transactions, col(name)).otherwise(0).alias(name)
            for name in turnover_cols
        ),
        when(has_transactions, col("opening_balance"))
        .otherwise(col("closing_balance"))
        .alias("opening_balance"),
        "closing_balance",
    )


def find_overdraft_periods(bank: Bank) -> DataFrame:
    """Find each account's periods of negative daily closing balances, with their length and lowest balance.

    A period ends on the next day with a non-negative closing balance. That date is the grouping key, computed
    as a running minimum in descending date order. Ongoing periods have a null ``end_date``.
    """
    is_overdrawn = col("closing_balance") < 0
    date_desc_window = Window.partitionBy("account_id").orderBy(desc("trans_date"))
    periods = (
        account_days(filter_not_null(bank.ledger(), "balance"), ["txn_count"])
        .withColumn(
            "end_date",
            F.min(when(~is_overdrawn, col("trans_date"))).over(date_desc_window),
        )
        .filter(is_overdrawn)
        .groupBy("account_id", "end_date")
        .agg(
            F.min("trans_date").alias("start_date"),
            F.min("closing_balance").alias("lowest_balance"),
        )
    )
    length_days = datediff("end_date", "start_date").alias("length_days")
    return periods.select(
        "account_id", "start_date", "end_date", length_days, "lowest_balance"
    )


def find_dormant_accounts(
    bank: Bank, as_of: date, max_idle_days: int = 90
) -> DataFrame:
    """Find accounts with no holder activity for over ``max_idle_days``, with their balance, loans and standing orders.

    The 30-day features can't detect dormancy: they drop to 0 after one inactive month, while interest and fees keep
    them above 0 indefinitely. An account that was never used is idle from its opening date; if that date is also null,
    it is returned with a null ``idle_days``.
    """
    facts = union_all(
        bank.ledger((FIRST_DAY, as_of)),
        bank.loans.filter(is_active_loan()).select("account_id", "loan_id"),
        bank.orders.select("account_id", "order_id"),
    )
    last_used = F.max(when(~is_bank_initiated(), col("trans_date")))
    accounts = aggregate_by_entity(
        bank.accounts,
        facts,
        ["account_id"],
        last_used.alias("last_used"),
        datediff(lit(as_of), coalesce(last_used, F.max("opened_date"))).alias(
            "idle_days"
        ),
        _last_balance(),
        count("loan_id").alias("active_loans"),
        (count("order_id") > 0).alias("has_standing_orders"),
    )
    return accounts.filter(isnull("idle_days") | (col("idle_days") > max_idle_days))


def _last_balance() -> Column:
    """Return an aggregate for the latest non-null balance by date, breaking ties by highest transaction id."""
    sort_key = when(isnotnull("balance"), struct("trans_date", "trans_id"))
    return max_by("balance", sort_key).alias("last_balance")
