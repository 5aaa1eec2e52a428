"""The many-to-many bridge table between clients and accounts. Each holder is attributed an account's full totals.

Only account-level aggregates are joined to the bridge table, never individual transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or

from ledgerfold.functions.codes import is_disponent, is_owner
from ledgerfold.operators.relational import skew_join, aggregate_by_entity
from ledgerfold.sources.bank import Bank


def get_account_holders(dispositions: DataFrame) -> DataFrame:
    """Deduplicate dispositions to one row per client and account, with flags for the client's roles."""
    return dispositions.groupBy("client_id", "account_id").agg(
        bool_or(is_owner()).alias("is_owner"),
        bool_or(is_disponent()).alias("is_disponent"),
    )


def join_to_holders(account_totals: DataFrame, holders: DataFrame) -> DataFrame:
    """Join each account's aggregates to all its holders, replacing ``account_id`` with ``client_id``."""
    client_accounts = holders.select("client_id", "account_id")
    return skew_join(client_accounts, account_totals, ["account_id"], "inner").drop(
        "account_id"
    )


def aggregate_by_client(
    bank: Bank, account_totals: DataFrame, *features: Column
) -> DataFrame:
    """Return one row per client, aggregating the client record and the totals of all their accounts."""
    account_facts = join_to_holders(
        account_totals, get_account_holders(bank.dispositions)
    )
    return aggregate_by_entity(bank.clients, account_facts, ["client_id"], *features)
