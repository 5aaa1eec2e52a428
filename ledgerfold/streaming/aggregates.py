"""Streaming aggregations of the transaction feed. Each starts a query that maintains the table at ``path``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, make_interval, trunc, window
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.metrics.activity import ACCOUNT_DAY_KEYS, account_days, flow_agg_exprs
from ledgerfold.metrics.holders import get_account_holders, join_to_holders
from ledgerfold.operators.relational import get_latest_per_key, filter_not_null
from ledgerfold.operators.sizing import repartition_for_row_count
from ledgerfold.sources.bank import ledger
from ledgerfold.sources.stored import MergeAggregation, StoredTable, by_hash, by_month
from ledgerfold.streaming.runner import aggregate_batches


def daily_account_totals(
    feed: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain turnover and closing balance per account and booking date. Late rows update their date at any age."""
    measures = ("txn_count", "amount_sum", "credit_amount", "debit_amount")
    closing_exprs = _latest(
        ("closing_trans_id", "closing_balance"), by="closing_trans_id"
    )
    merge_agg = MergeAggregation(ACCOUNT_DAY_KEYS, _sum_exprs(measures) | closing_exprs)
    entries = ledger(feed).select(
        "account_id", "trans_date", "trans_id", "type", "amount", "balance"
    )
    table = StoredTable(feed.sparkSession, path, by_month("trans_date"), merge_agg)
    return aggregate_batches(
        entries,
        table,
        lambda batch_df: account_days(batch_df, measures),
        trigger_interval,
    )


def sliding_activity(
    feed: DataFrame,
    path: str,
    trigger_interval: str | None = None,
    window_days: int = 30,
    slide_days: int = 10,
) -> StreamingQuery:
    """Maintain transaction count, total and maximum amount per account and sliding window of posting time.

    Rows are pre-aggregated per slide interval, so only the partial aggregates are exploded into overlapping windows.
    These are first repartitioned by account, sized to the batch, so each task can aggregate its windows locally.
    """
    if window_days % slide_days:
        raise ValueError("The window must be a whole number of slides")
    slide_duration = f"{slide_days} days"
    keys = ["account_id", "window_start", "window_end"]
    merge_agg = MergeAggregation(
        keys,
        _sum_exprs(("txn_count", "amount_sum")) | {"max_amount": "max(max_amount)"},
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        slide_totals = (
            batch_df.withColumn(
                "slide_start", window("posted_at", slide_duration).start
            )
            .groupBy("account_id", "slide_start")
            .agg(
                *flow_agg_exprs("txn_count", "amount_sum"),
                F.max("amount").alias("max_amount"),
            )
        )
        window_starts = [
            col("slide_start") - _utc_days(days)
            for days in range(0, window_days, slide_days)
        ]
        windows = repartition_for_row_count(
            slide_totals, "account_id", batch_df.count()
        ).withColumn("window_start", explode(array(*window_starts)))
        return merge_agg.apply(
            windows.withColumn(
                "window_end", col("window_start") + _utc_days(window_days)
            )
        )

    entries = filter_not_null(feed, "account_id").select(
        "account_id", "posted_at", "amount"
    )
    table = StoredTable(feed.sparkSession, path, by_month("window_start"), merge_agg)
    return aggregate_batches(entries, table, aggregate_batch, trigger_interval)


def latest_balances(
    feed: DataFrame,
    path: str,
    trigger_interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain each account's latest balance by booking date and transaction ID, regardless of arrival order."""
    keys = ["account_id"]
    values = ("trans_id", "trans_date", "balance", "posted_at")
    order_by = ("trans_date", "trans_id")
    merge_agg = MergeAggregation(
        keys, _latest(values, by=f"struct({', '.join(order_by)})")
    )
    entries = filter_not_null(ledger(feed), "balance").select(*keys, *values)
    table = StoredTable(
        feed.sparkSession,
        path,
        by_hash(feed.sparkSession, "account_id", buckets),
        merge_agg,
    )
    return aggregate_batches(
        entries,
        table,
        lambda batch_df: get_latest_per_key(batch_df, keys, order_by),
        trigger_interval,
    )


def client_cashflow(
    feed: DataFrame,
    dispositions: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain cash flow per client and booking month across all of the client's accounts.

    Each batch is pre-aggregated per account before the join fans it out to the account holders.
    """
    keys = ["client_id", "month"]
    measures = ("txn_count", "credit_amount", "debit_amount", "salary_inflow")
    holders = get_account_holders(dispositions)
    net_in_cents = "rint((sum(credit_amount) - sum(debit_amount)) * 100)"
    merge_agg = MergeAggregation(
        keys, _sum_exprs(measures) | {"net_cashflow": f"{net_in_cents} / 100 + 0"}
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return merge_agg.apply(
            join_to_holders(
                batch_df.groupBy("account_id", "month").agg(*flow_agg_exprs(*measures)),
                holders,
            )
        )

    month = trunc("trans_date", "month").alias("month")
    entries = ledger(feed).select("account_id", month, "type", "k_symbol", "amount")
    table = StoredTable(feed.sparkSession, path, by_month("month"), merge_agg)
    return aggregate_batches(entries, table, aggregate_batch, trigger_interval)


def _utc_days(num_days: int) -> Column:
    """Return ``num_days`` as an interval in hours, which unlike days have the same length in every time zone."""
    return make_interval(hours=lit(24 * num_days))


def _sum_exprs(columns: Sequence[str]) -> dict[str, str]:
    return {column: f"sum({column})" for column in columns}


def _latest(columns: Sequence[str], by: str) -> dict[str, str]:
    return {column: f"max_by({column}, {by})" for column in columns}
