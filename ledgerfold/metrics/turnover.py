"""A stored table of daily turnover per account, updated incrementally from batches of postings."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ledgerfold.functions.dates import to_utc_datetime
from ledgerfold.metrics.activity import ACCOUNT_DAY_KEYS, flow_agg_exprs
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.stored import MergeAggregation, StoredTable, by_month

_MEASURES = ("txn_count", "amount_sum")


def get_turnover_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of transaction counts and sums per account and day."""
    merge_aggregation = MergeAggregation(
        ACCOUNT_DAY_KEYS, {measure: f"sum({measure})" for measure in _MEASURES}
    )
    return StoredTable(spark, path, by_month("trans_date"), merge_aggregation)


def upsert_postings(
    table: StoredTable, bank: Bank, start: date | None, end: date | None
) -> None:
    """Upsert the totals of transactions posted in ``[start, end)``. Either bound may be None for an open range.

    A late posting updates the row for its transaction date. Batches must arrive in order and not overlap; one that
    ends at or before the stored watermark is treated as a replay and skipped.
    """
    new_watermark = (end or date.max).isoformat()
    if new_watermark <= table.progress().get("posted_before", ""):
        return
    postings = bank.ledger()
    postings = (
        postings.filter(col("posted_at") >= to_utc_datetime(start))
        if start
        else postings
    )
    postings = (
        postings.filter(col("posted_at") < to_utc_datetime(end)) if end else postings
    )
    table.fold_in(
        postings.groupBy(*ACCOUNT_DAY_KEYS).agg(*flow_agg_exprs(*_MEASURES)),
        posted_before=new_watermark,
    )
