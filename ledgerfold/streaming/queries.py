"""Predefined queries that stream all available data from a table and return the stored result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.ingest.transactions import TransactionTables
from ledgerfold.scratch import scratch_path
from ledgerfold.sources.bank import Bank, extract_path, requests_path
from ledgerfold.sources.layouts import REQUESTS_SCHEMA, get_extract_schema
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.definitions import ACTIVITY_VIEW
from ledgerfold.store.history import store_activity
from ledgerfold.streaming import aggregates
from ledgerfold.streaming.ingest import deduplicate_feed
from ledgerfold.streaming.requests import answer_requests
from ledgerfold.streaming.runner import read_parquet_stream
from ledgerfold.streaming.transfers import TransferMatcher


def stream_trans_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction feed into a table with one row per valid transaction."""
    output_dir = scratch_path(spark, "stream")
    deduplicate_feed(
        _read_transaction_stream(spark, data_dir), output_dir
    ).awaitTermination()
    accepted_df = TransactionTables(spark, output_dir).accepted.read()
    return accepted_df.select(
        "trans_id", "account_id", "trans_date", "type", "amount", "balance", "posted_at"
    )


def stream_daily_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's daily totals and closing balances from the transaction feed."""
    return _run_to_completion(
        aggregates.daily_account_totals, _read_transaction_stream(spark, data_dir)
    ).drop("closing_trans_id")


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's activity in 30-day windows of posting time, sliding every 10 days."""
    return _run_to_completion(
        aggregates.sliding_activity, _read_transaction_stream(spark, data_dir)
    )


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's latest balance from the transaction feed."""
    return _run_to_completion(
        aggregates.latest_balances, _read_transaction_stream(spark, data_dir)
    )


def stream_client_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each client's monthly cash flow from the transaction feed."""
    dispositions = Bank.in_folder(spark, data_dir).dispositions
    return _run_to_completion(
        aggregates.client_cashflow,
        _read_transaction_stream(spark, data_dir),
        dispositions,
    )


def stream_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming feature requests from the stored account activity and return the response log."""
    view = ACTIVITY_VIEW.only("account_txn_count_30d")
    history = store_activity(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "history"), view
    )
    requests = read_parquet_stream(
        spark, requests_path(data_dir), REQUESTS_SCHEMA
    ).drop("client_id", "loan_id")
    return _run_to_completion(answer_requests, requests, view, history.read()).drop(
        "account_id", "event_timestamp"
    )


def stream_transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the debit of each internal transfer to a credit posted within an hour of it."""
    matcher = TransferMatcher(spark, scratch_path(spark, "stream"))
    matcher.start(_read_transaction_stream(spark, data_dir)).awaitTermination()
    return matcher.debits()


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, extract_path(data_dir, "trans"), get_extract_schema("trans")
    )


def _run_to_completion(
    start_query: Callable[..., StreamingQuery], feed: DataFrame, *args
) -> DataFrame:
    path = scratch_path(feed.sparkSession, "stream")
    start_query(feed, *args, path).awaitTermination()
    return StoredTable(feed.sparkSession, path).read()
