"""Graph metrics for transfers between the bank's own accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerfold.functions.codes import defaulted, is_debit
from ledgerfold.operators.graphs import find_nearest_sources, pagerank
from ledgerfold.operators.salting import HotKeys
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank, deduplicate_transactions


def centrality(bank: Bank, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each account's PageRank, weighting edges by total transfer amount."""
    transfers = deduplicate_transactions(
        _build_transfer_edges(bank).filter(col("amount") > 0), "src", "dst", "amount"
    )
    edges = _filter_internal_edges(
        bank, transfers.groupBy("src", "dst").agg(F.sum("amount").alias("weight"))
    )
    return pagerank(
        _select_account_ids(bank, "node"), edges, iterations, damping
    ).withColumnRenamed("node", "account_id")


def compute_hops_from_default(bank: Bank) -> DataFrame:
    """Return each account's hop count from the nearest account with a defaulted loan, or null if unreachable."""
    defaulted_accounts = (
        bank.loans.filter(defaulted())
        .select(col("account_id").alias("node"))
        .distinct()
    )
    sources = defaulted_accounts.join(_select_account_ids(bank, "node"), "node")
    edges = _filter_internal_edges(
        bank, _build_transfer_edges(bank).select("src", "dst").distinct()
    )
    distances = find_nearest_sources(sources, edges).withColumnsRenamed(
        {"node": "account_id", "source": "source_account_id"}
    )
    return bank.accounts.select("account_id").join(distances, "account_id", "left")


def _build_transfer_edges(bank: Bank) -> DataFrame:
    debits = bank.transactions.filter(
        is_debit() & (col("account_id") != col("partner_id"))
    )
    return debits.withColumnsRenamed({"account_id": "src", "partner_id": "dst"})


def _filter_internal_edges(bank: Bank, edges: DataFrame) -> DataFrame:
    internal_edges = materialized_edges = materialize(edges)
    edge_count = materialized_edges.count()
    for endpoint in ("src", "dst"):
        internal_edges = HotKeys(materialized_edges, [endpoint], edge_count).join(
            internal_edges, _select_account_ids(bank, endpoint), "inner"
        )
    return internal_edges


def _select_account_ids(bank: Bank, alias: str) -> DataFrame:
    return bank.accounts.select(col("account_id").alias(alias))
