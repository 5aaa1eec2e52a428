"""On-demand features, computed at the exact request timestamp without intermediate snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerfold.functions.codes import is_credit, is_debit
from ledgerfold.functions.dates import to_microseconds
from ledgerfold.functions.totals import to_cents, total
from ledgerfold.metrics.activity import WINDOW_DAYS
from ledgerfold.operators.as_of import MAX_BROADCAST_REQUESTS
from ledgerfold.operators.relational import filter_not_null, union_all
from ledgerfold.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from ledgerfold.store.retrieval import REQUEST_TIME, require_columns

DEFAULT_WINDOW = timedelta(WINDOW_DAYS)


def compute_request_time_features(
    requests: DataFrame, transactions: DataFrame, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the windowed posting count, credit and debit totals, and last known balance per ``request_id``.

    A window total is the account's running total at the window end minus the running total just before its start.
    Each request adds two boundary rows, signed 1 and -1, to the account's timeline, which avoids a range join to
    individual transactions. Requests with a null account or timestamp get null features.
    """
    require_columns(requests, ["request_id", "account_id", REQUEST_TIME])
    boundaries = _build_window_boundaries(requests, window)
    boundary_count, max_boundary_micros = boundaries.agg(
        count("*"), zeroifnull(F.max("moment"))
    ).first()
    postings = _build_posting_events(
        transactions.filter(
            col("posted_at") <= timestamp_micros(lit(max_boundary_micros))
        )
    )
    if boundary_count <= 2 * MAX_BROADCAST_REQUESTS:
        postings = _prune_postings(postings, boundaries)
    sign = col("sign")
    timeline = with_running_aggregates(
        union_all(postings.distinct(), boundaries),
        ["account_id"],
        # Postings have a null request_id, so they sort before boundary rows with the same timestamp.
        ["moment", "request_id", "trans_id"],
        {
            "entries": running_sum("entry"),
            "credits": running_sum("credit_cents"),
            "debits": running_sum("debit_cents"),
            "newest": running_max(
                when(isnotnull("balance"), struct("trans_id", "balance"))
            ),
        },
        sample_from=union_all(postings, boundaries),
        # Upper bound available from Parquet metadata, without scanning any columns.
        row_count=transactions.count() + boundary_count,
    )
    features_df = (
        filter_not_null(timeline, "request_id")
        .groupBy("request_id")
        .agg(
            total(sign * col("entries")).alias("txn_count"),
            (total(sign * col("credits")).cast("double") / 100).alias("credit_amount"),
            (total(sign * col("debits")).cast("double") / 100).alias("debit_amount"),
            F.max(when(sign == 1, col("newest.balance"))).alias("last_balance"),
        )
    )
    incomplete_requests = requests.filter(isnull("account_id") | isnull(REQUEST_TIME))
    return union_all(features_df, incomplete_requests.select("request_id"))


def _build_posting_events(transactions: DataFrame) -> DataFrame:
    # Use cents to avoid losing precision when subtracting running totals that are far larger than a window total.
    cents = to_cents(col("amount"))
    return filter_not_null(transactions, "account_id", "posted_at").select(
        "account_id",
        unix_micros("posted_at").alias("moment"),
        "trans_id",
        lit(1).alias("entry"),
        when(is_credit(), cents).alias("credit_cents"),
        when(is_debit(), cents).alias("debit_cents"),
        "balance",
    )


def _prune_postings(postings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Keep postings up to each account's latest request, using a broadcast join to filter before any shuffle."""
    latest_boundaries = broadcast(
        boundaries.groupBy("account_id").agg(F.max("moment").alias("last_mark"))
    )
    return (
        postings.join(latest_boundaries, "account_id")
        .filter(col("moment") <= col("last_mark"))
        .drop("last_mark")
    )


def _build_window_boundaries(requests: DataFrame, window: timedelta) -> DataFrame:
    end = unix_micros(REQUEST_TIME)
    exclusive_start = end - to_microseconds(window) - 1
    boundary_cols = stack(lit(2), end, lit(1), exclusive_start, lit(-1)).alias(
        "moment", "sign"
    )
    return filter_not_null(requests, "account_id", REQUEST_TIME).select(
        "account_id", "request_id", boundary_cols
    )
