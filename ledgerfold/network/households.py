"""Households: connected components of clients linked by shared accounts, identified by their minimum client id."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerfold.functions.codes import is_active_loan
from ledgerfold.functions.totals import totals
from ledgerfold.metrics.activity import flow_agg_exprs, get_transactions_in_windows
from ledgerfold.operators.graphs import connected_components
from ledgerfold.operators.relational import skew_join, union_all
from ledgerfold.operators.salting import salted_join
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank


def assign_households(bank: Bank) -> DataFrame:
    """Return each client's ``household_id`` and ``household_size``.

    Each account holder is linked only to the holder with the minimum client id. This yields the same components as
    linking every pair, with at most one edge per disposition.
    """
    holders = _get_known_holders(bank)
    min_holders = holders.groupBy("account_id").agg(F.min("client_id").alias("dst"))
    edges = skew_join(holders, min_holders, ["account_id"], "inner").withColumnRenamed(
        "client_id", "src"
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "client_id")
    )
    households = members.groupBy("component").agg(
        F.min("client_id").alias("lowest"), count("*").alias("size")
    )
    return bank.clients.join(
        salted_join(members, households, ["component"]), "client_id", "left"
    ).select(
        "client_id",
        coalesce("lowest", "client_id").alias("household_id"),
        coalesce("size", lit(1)).alias("household_size"),
    )


def compute_household_exposure(
    bank: Bank, members: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate active loans and 30-day cash flow for each household in ``members``, counting each account once.

    All holders of an account share a household, so the account is attributed only to the holder with the minimum id.
    """
    amount_cols = ("active_loan_amount", "credit_amount", "debit_amount")
    facts = union_all(
        _get_known_holders(bank),
        bank.loans.filter(is_active_loan()).select(
            "account_id", col("amount").alias("active_loan_amount")
        ),
        get_transactions_in_windows(bank, [as_of]).select(
            "account_id", "type", "amount"
        ),
    )
    account_totals = facts.groupBy("account_id").agg(
        F.min("client_id").alias("client_id"),
        *totals("active_loan_amount"),
        *flow_agg_exprs("credit_amount", "debit_amount")
    )
    client_totals = account_totals.groupBy("client_id").agg(
        count("*").alias("account_count"), *totals(*amount_cols)
    )
    by_household = members.join(client_totals, "client_id", "left").groupBy(
        "household_id"
    )
    return by_household.agg(
        count("*").alias("client_count"), *totals("account_count", *amount_cols)
    )


def _get_known_holders(bank: Bank) -> DataFrame:
    return bank.dispositions.select("client_id", "account_id").join(
        bank.clients, "client_id", "left_semi"
    )
