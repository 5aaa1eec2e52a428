"""Customer metrics: age, accounts and cards, plus the transactions, loans and standing orders of those accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, zeroifnull

from ledgerfold.functions.births import age_years, birth_date
from ledgerfold.functions.dates import utc_day
from ledgerfold.functions.totals import pooled_mean, total
from ledgerfold.metrics.holders import get_account_holders, join_to_holders
from ledgerfold.metrics.rules import CURRENT_RULES, MetricRules
from ledgerfold.operators.relational import aggregate_by_entity, union_all
from ledgerfold.operators.snapshots import repartition_and_expand_to_dates
from ledgerfold.sources.bank import Bank


def compute_customer_features(
    bank: Bank,
    account_totals: DataFrame,
    dates: Sequence[date],
    rules: MetricRules = CURRENT_RULES,
) -> DataFrame:
    """Compute the twenty features per client and date from the ``compute_account_totals`` output for those dates.

    All client facts are unioned into one DataFrame and aggregated once.
    """
    holders = get_account_holders(bank.dispositions)
    account_facts = join_to_holders(
        union_all(account_totals, _aggregate_active_loans(bank, dates, rules)), holders
    )
    facts = union_all(
        account_facts,
        repartition_and_expand_to_dates(
            _get_client_cards(bank, rules), dates, "client_id", bank.cards
        ),
    )
    features = [expr.alias(name) for name, expr in _feature_exprs().items()]
    clients = repartition_and_expand_to_dates(
        _build_client_profiles(bank, holders, rules), dates, "client_id", bank.clients
    )
    return aggregate_by_entity(clients, facts, ["client_id", "feature_date"], *features)


def _feature_exprs() -> dict[str, Column]:
    """Return the feature aggregations. Counts and amounts default to 0; unknown age, tenure or recency stays null."""
    return {
        "customer_age_years": age_years(F.max("born"), "feature_date"),
        "customer_tenure_days": datediff("feature_date", F.min("opened_date")),
        "customer_num_accounts": F.max("accounts"),
        "customer_num_owner_accounts": F.max("owned_accounts"),
        "customer_num_disponent_accounts": F.max("entrusted_accounts"),
        "customer_has_card_flag": (count("card_id") > 0).cast("int"),
        "customer_num_cards": count("card_id"),
        "customer_card_recency_days": datediff("feature_date", F.max("issue_date")),
        "customer_avg_account_balance_30d": pooled_mean("balance_sum", "balance_days"),
        "customer_max_account_balance_30d": zeroifnull(F.max("max_balance")),
        "customer_total_txn_count_30d": total("txn_count"),
        "customer_total_txn_amount_30d": total("amount_sum"),
        "customer_avg_txn_amount_30d": pooled_mean("amount_sum", "amount_count"),
        "customer_credit_txn_amount_30d": total("credit_amount"),
        "customer_debit_txn_amount_30d": total("debit_amount"),
        "customer_net_cashflow_30d": total("credit_amount") - total("debit_amount"),
        "customer_salary_inflow_30d": total("salary_inflow"),
        "customer_loan_count_active": total("loan_count"),
        "customer_total_loan_amount_active": total("loan_amount"),
        "customer_standing_order_amount_monthly": total("order_amount"),
    }


def _build_client_profiles(
    bank: Bank, holders: DataFrame, rules: MetricRules
) -> DataFrame:
    """Return one row per client with the date-independent attributes: birth date and account counts."""
    date_of_birth = birth_date(
        col("birth_number"), rules.birth_pivot, rules.raised_birth_months
    )
    return aggregate_by_entity(
        bank.clients.select("client_id", date_of_birth.alias("born")),
        holders,
        ["client_id"],
        F.max("born").alias("born"),
        count("account_id").alias("accounts"),
        count_if("is_owner").alias("owned_accounts"),
        count_if("is_disponent").alias("entrusted_accounts"),
    )


def _get_client_cards(bank: Bank, rules: MetricRules) -> DataFrame:
    cards = bank.cards.select(
        "disp_id", "card_id", utc_day("issued").alias("issue_date")
    )
    return rules.seen_from(
        cards.join(bank.dispositions.select("disp_id", "client_id"), "disp_id"),
        "issue_date",
    )


def _aggregate_active_loans(
    bank: Bank, dates: Sequence[date], rules: MetricRules
) -> DataFrame:
    active_loans = rules.seen_from(
        bank.loans.filter(col("status").isin(*rules.active_statuses)), "start_date"
    )
    grouped = repartition_and_expand_to_dates(
        active_loans, dates, "account_id", bank.loans
    ).groupBy("account_id", "feature_date")
    return grouped.agg(
        count("*").alias("loan_count"), F.sum("amount").alias("loan_amount")
    )
