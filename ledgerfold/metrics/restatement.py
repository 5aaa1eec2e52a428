"""Restatement of published account snapshots for late-arriving transactions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.functions.dates import utc_day
from ledgerfold.functions.totals import total, totals
from ledgerfold.metrics.activity import (
    ACCOUNT_DAY_KEYS,
    WINDOW_DAYS,
    aggregate_account_windows,
    flow_agg_exprs,
    get_transactions_in_windows,
)
from ledgerfold.operators.snapshots import with_validity_window, expand_to_dates
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.stored import StoredTable

_SNAPSHOT_KEYS = ["account_id", "feature_date"]


def publish_turnover(bank: Bank, table: StoredTable, dates: Sequence[date]) -> None:
    """Write each account's 30-day count and sum, using only transactions posted by the end of each date.

    The ``published_`` columns preserve the original values for auditing; restatement changes only the features.
    """
    is_posted = col("posted_date") <= col("feature_date")
    published = aggregate_account_windows(
        bank.accounts,
        _aggregate_by_posting_date(get_transactions_in_windows(bank, dates)),
        dates,
        total("txn_count", is_posted).alias("published_count"),
        total("amount_sum", is_posted).alias("published_amount"),
    ).withColumns(
        {
            "account_txn_count_30d": col("published_count"),
            "account_txn_amount_sum_30d": col("published_amount"),
        }
    )
    table.replace([day.isoformat() for day in dates], published)


def restate_turnover(bank: Bank, table: StoredTable) -> None:
    """Upsert the snapshots whose window contains late-arriving transactions, leaving other rows unchanged.

    Only the late transactions are aggregated. They are added to the published values rather than the current
    ones, so restatement is idempotent.
    """
    dates = [date.fromisoformat(partition) for partition in table.partitions()]
    if not dates:
        return
    late_totals = _aggregate_by_posting_date(
        get_transactions_in_windows(bank, dates)
    ).filter(col("posted_date") > col("trans_date"))
    adjustments = (
        expand_to_dates(
            with_validity_window(late_totals, "trans_date", WINDOW_DAYS), dates
        )
        .filter(col("posted_date") > col("feature_date"))
        .groupBy(_SNAPSHOT_KEYS)
        .agg(*totals("txn_count", "amount_sum"))
    )
    features = {
        "account_txn_count_30d": col("published_count") + col("txn_count"),
        "account_txn_amount_sum_30d": col("published_amount") + col("amount_sum"),
    }
    table.upsert(
        table.read()
        .join(adjustments, _SNAPSHOT_KEYS)
        .withColumns(features)
        .drop("txn_count", "amount_sum"),
        _SNAPSHOT_KEYS,
    )


def get_restated_rows(table: StoredTable) -> DataFrame:
    """Return the restated snapshots with their published and current values."""
    comparison = table.read().select(
        *_SNAPSHOT_KEYS,
        "published_count",
        col("account_txn_count_30d").alias("restated_count"),
        "published_amount",
        col("account_txn_amount_sum_30d").alias("restated_amount"),
    )
    return comparison.filter(col("restated_count") > col("published_count"))


def _aggregate_by_posting_date(ledger: DataFrame) -> DataFrame:
    postings = ledger.withColumn("posted_date", utc_day("posted_at"))
    return postings.groupBy(*ACCOUNT_DAY_KEYS, "posted_date").agg(
        *flow_agg_exprs("txn_count", "amount_sum")
    )
