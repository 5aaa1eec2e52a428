"""Upsert incoming corrections into stored transactions and loan metrics.

Both tables have an ``action`` column with each row's status relative to the initial load: 'kept', 'replaced' or
'inserted'. Upserts are idempotent: reapplying the same changes leaves every row and its action unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerfold.ingest.lines import get_latest_changes
from ledgerfold.metrics.loans import compute_loan_features
from ledgerfold.sources.bank import Bank, cast_to_schema
from ledgerfold.sources.stored import StoredTable, by_hash, by_month


def store_transactions(bank: Bank, path: str) -> StoredTable:
    """Write deduplicated, typed transactions, partitioned by month, as the target for later corrections."""
    transactions_df = bank.transactions.distinct().withColumn("action", lit("kept"))
    table = StoredTable(transactions_df.sparkSession, path, by_month("trans_date"))
    table.overwrite(transactions_df)
    return table


def apply_transaction_corrections(table: StoredTable, lines_df: DataFrame) -> None:
    """Upsert full transaction rows. A transaction whose date changes moves to the matching month partition."""
    _upsert(
        table,
        cast_to_schema(get_latest_changes(lines_df, "trans"), "trans"),
        "trans_id",
    )


def store_loan_metrics(
    bank: Bank, path: str, as_of: date, num_buckets: int | None = None
) -> StoredTable:
    """Write the loan metrics for one date as the target for later corrections."""
    metrics_df = compute_loan_features(bank.loans, [as_of]).withColumn(
        "action", lit("kept")
    )
    table = StoredTable(
        metrics_df.sparkSession,
        path,
        by_hash(metrics_df.sparkSession, "loan_id", num_buckets),
    )
    table.overwrite(metrics_df, as_of=as_of.isoformat())
    return table


def apply_loan_corrections(table: StoredTable, lines_df: DataFrame) -> None:
    """Compute metrics for only the incoming loans, using the table's as-of date, and upsert them."""
    as_of = date.fromisoformat(table.progress()["as_of"])
    _upsert(
        table,
        compute_loan_features(
            cast_to_schema(get_latest_changes(lines_df, "loan"), "loan"), [as_of]
        ),
        "loan_id",
    )


def _upsert(table: StoredTable, changes_df: DataFrame, key: str) -> None:
    def with_action(new_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
        initial_load_df = replaced_df.filter(col("action") != "inserted").select(
            key, lit("replaced").alias("action")
        )
        return new_df.join(initial_load_df, key, "left").fillna({"action": "inserted"})

    table.upsert(changes_df, [key], with_action)
