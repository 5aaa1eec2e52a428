"""Account metrics: tenure, 30-day turnover, average closing balance and standing orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_divide, zeroifnull

from ledgerfold.functions.totals import totals
from ledgerfold.metrics.activity import (
    FLOW_METRICS,
    get_point_in_time_account_days,
    get_account_days_for_dates,
    expand_to_windows,
    get_transactions_in_windows,
)
from ledgerfold.metrics.rules import CURRENT_RULES, MetricRules
from ledgerfold.operators.relational import union_all
from ledgerfold.operators.snapshots import repartition_and_expand_to_dates
from ledgerfold.sources.bank import Bank


def compute_account_totals(
    bank: Bank, dates: Sequence[date], rules: MetricRules = CURRENT_RULES
) -> DataFrame:
    """Compute the aggregates shared by account and customer metrics, per account and date, in one ledger scan.

    Averages are stored as a sum and a count so they can be combined across a client's accounts. Ids missing from
    the accounts table still count toward their holders' metrics; ``listed`` flags the ids that are present.
    """
    accounts = bank.accounts.select(
        "account_id", "opened_date", lit(True).alias("listed")
    )
    order_totals = bank.orders.groupBy("account_id").agg(
        F.sum("amount").alias("order_amount")
    )
    static_facts = union_all(rules.seen_from(accounts, "opened_date"), order_totals)
    ledger = get_transactions_in_windows(bank, dates)
    if rules.hide_unposted:
        static_snapshots = repartition_and_expand_to_dates(
            static_facts, dates, "account_id", bank.accounts
        )
        facts = union_all(
            get_point_in_time_account_days(ledger, dates), static_snapshots
        )
    else:
        facts = expand_to_windows(
            get_account_days_for_dates(ledger, dates),
            static_facts,
            dates,
            bank.accounts,
        )
    return facts.groupBy("account_id", "feature_date").agg(
        F.max("listed").alias("listed"),
        F.min("opened_date").alias("opened_date"),
        F.sum("closing_balance").alias("balance_sum"),
        count("closing_balance").alias("balance_days"),
        F.max("closing_balance").alias("max_balance"),
        *totals(*FLOW_METRICS, "order_amount"),
    )


def compute_account_features(account_totals: DataFrame) -> DataFrame:
    """Derive the five features per account and date from the output of ``compute_account_totals``.

    The average balance covers only days with a transaction. Tenure is null if the opening date is unknown; the
    other features default to 0 when there are no values to aggregate.
    """
    return account_totals.filter("listed").select(
        "account_id",
        "feature_date",
        datediff("feature_date", "opened_date").alias("account_tenure_days"),
        col("txn_count").alias("account_txn_count_30d"),
        col("amount_sum").alias("account_txn_amount_sum_30d"),
        zeroifnull(try_divide("balance_sum", "balance_days")).alias(
            "account_avg_balance_30d"
        ),
        col("order_amount").alias("account_standing_order_amount_sum"),
    )
