"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerfold.folders import Journal
from ledgerfold.ingest.transactions import TransactionTables
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.definitions import ACTIVITY_VIEW
from ledgerfold.store.history import store_activity
from ledgerfold.streaming import aggregates, queries
from ledgerfold.streaming.ingest import (
    deduplicate_feed,
    summarize_ingested_files,
    ingest_arriving_files,
    read_ingested,
)
from ledgerfold.streaming.requests import answer_requests
from ledgerfold.streaming.runner import read_parquet_stream
from ledgerfold.streaming.transfers import TransferMatcher
from tests.support import (
    SCHEMAS,
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_bank,
    instant,
)

NUM_BATCHES = 3


def make_batched_stream(spark, folder: Path, table_name: str, rows: pa.Table):
    """Return a streaming DataFrame with the rows split round-robin across micro-batches."""
    folder.mkdir()
    for batch in range(NUM_BATCHES):
        pq.write_table(
            rows.take(list(range(batch, len(rows), NUM_BATCHES))),
            folder / f"{batch}.parquet",
        )
    return read_parquet_stream(
        spark, str(folder), SCHEMAS[table_name], files_per_batch=1
    )


def run_with_restart(start_stream) -> None:
    """Fail a stream between a batch's table commit and its checkpoint, then restart it and run to completion."""
    original_append = Journal.append

    def append_then_fail(journal: Journal, record: dict, after: dict) -> None:
        original_append(journal, record, after)
        if after.get("progress"):
            raise Stopped

    with patch.object(Journal, "append", append_then_fail), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


@pytest.fixture
def feed(spark, odd_folder, tmp_path):
    return make_batched_stream(
        spark,
        tmp_path / "feed",
        "bank_trans",
        pq.read_table(f"{odd_folder}/bank_trans.parquet"),
    )


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize(
    ("start", "query"),
    [
        (aggregates.daily_account_totals, queries.stream_daily_account_totals),
        (aggregates.sliding_activity, queries.stream_sliding_activity),
        (aggregates.latest_balances, queries.stream_latest_balance),
    ],
)
def test_account_aggregates(spark, odd_folder, feed, path, start, query):
    run_with_restart(lambda: start(feed, path))
    assert_matches_sql(
        StoredTable(spark, path).read().drop("closing_trans_id"), query, odd_folder
    )


def test_client_cashflow(spark, odd_bank, odd_folder, feed, path):
    run_with_restart(
        lambda: aggregates.client_cashflow(feed, odd_bank.dispositions, path)
    )
    assert_matches_sql(
        StoredTable(spark, path).read(), queries.stream_client_cashflow, odd_folder
    )


@pytest.mark.parametrize(
    "stream", ["daily", "sliding", "balances", "cashflow", "transfers"]
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, path, stream):
    num_accounts = 6000
    dispositions_df = make_bank(
        spark, disp=[(n, n, n, "OWNER") for n in range(num_accounts)]
    ).dispositions
    start_stream = {
        "daily": aggregates.daily_account_totals,
        "sliding": aggregates.sliding_activity,
        "balances": aggregates.latest_balances,
        "cashflow": lambda feed, path: aggregates.client_cashflow(
            feed, dispositions_df, path
        ),
        "transfers": lambda feed, path: TransferMatcher(spark, path).start(feed),
    }[stream]

    def ingest_and_count_rows(ids: range) -> int:
        base_row = {
            "date": "250105",
            "type": "DEBIT",
            "amount": 1.0,
            "balance": 1.0,
            "partner_id": -1,
        }
        timestamps = (instant("2025-01-05") + timedelta(seconds=n) for n in ids)
        rows = [
            base_row | {"trans_id": n, "account_id": n % num_accounts, "posted_at": ts}
            for n, ts in zip(ids, timestamps)
        ]
        pq.write_table(
            make_arrow_table(SCHEMAS["bank_trans"], rows),
            tmp_path / "feed" / f"{ids.start}.parquet",
        )
        start_stream(
            read_parquet_stream(spark, tmp_path / "feed", SCHEMAS["bank_trans"]), path
        ).awaitTermination()
        return StoredTable(spark, path).read_all_files().count()

    (tmp_path / "feed").mkdir()
    initial_count = ingest_and_count_rows(range(num_accounts))
    assert initial_count >= num_accounts
    assert (
        200
        <= ingest_and_count_rows(range(num_accounts, num_accounts + 200))
        - initial_count
        <= 3 * 200
    )


def test_deduplication_writes_each_transaction_to_exactly_one_table(
    spark, odd_bank, odd_folder, feed, path
):
    run_with_restart(lambda: deduplicate_feed(feed, path))
    tables = TransactionTables(spark, path)
    accepted_df = tables.accepted.read().drop(
        "operation", "k_symbol", "partner_id", "partner_ref", "memo"
    )
    assert_matches_sql(accepted_df, queries.stream_trans_dedup, odd_folder)
    stored_ids_df = accepted_df.select("trans_id").union(
        tables.rejected.read().select("trans_id")
    )
    assert_rows(
        stored_ids_df, odd_bank.transactions.select("trans_id").distinct().collect()
    )


def test_request_log(spark, odd_bank, odd_folder, tmp_path, path):
    view = ACTIVITY_VIEW.only("account_txn_count_30d")
    history_df = store_activity(odd_bank, tmp_path / "history", view).read()
    requests_table = pq.read_table(f"{odd_folder}/feature_requests.parquet")
    requests_df = make_batched_stream(
        spark, tmp_path / "feed", "feature_requests", requests_table
    )
    run_with_restart(lambda: answer_requests(requests_df, view, history_df, path))
    result_df = StoredTable(spark, path).read().drop(*requests_table.column_names[1:])
    assert_matches_sql(result_df, queries.stream_request_features, odd_folder)


def test_transfer_matching(spark, odd_folder, feed, path):
    run_with_restart(lambda: TransferMatcher(spark, path).start(feed))
    assert_matches_sql(
        TransferMatcher(spark, path).debits(),
        queries.stream_transfer_matching,
        odd_folder,
    )


def test_transfer_legs_match_across_batches_and_month_boundary(spark, tmp_path, path):
    debit = {"type": "DEBIT", "account_id": 1, "partner_id": 2, "amount": 5.0}
    credit = {"type": "CREDIT", "account_id": 2, "partner_id": 1, "amount": 5.0}
    legs = [
        debit | {"trans_id": 10, "posted_at": instant("2025-01-31 23:30")},
        credit | {"trans_id": 8, "posted_at": instant("2025-01-31 22:30")},
        credit | {"trans_id": 7, "posted_at": instant("2025-02-01 00:30")},
    ]
    feed = make_batched_stream(
        spark,
        tmp_path / "feed",
        "bank_trans",
        make_arrow_table(SCHEMAS["bank_trans"], legs),
    )
    matcher = TransferMatcher(spark, path)
    matcher.start(feed).awaitTermination()
    assert_rows(matcher.debits(), [(10, 1, 2, 5.0, 7)])


def test_running_stream_is_immediately_readable_and_processes_new_files(
    spark, tmp_path, path
):
    (tmp_path / "feed").mkdir()
    row = {"trans_id": 1, "account_id": 2, "date": "250101", "balance": 3.0}
    pq.write_table(
        make_arrow_table(SCHEMAS["bank_trans"], [row]), tmp_path / "upload.parquet"
    )
    stream = aggregates.latest_balances(
        read_parquet_stream(spark, tmp_path / "feed", SCHEMAS["bank_trans"]),
        path,
        "1 second",
    )
    try:
        assert_rows(StoredTable(spark, path).read(), [])
        (tmp_path / "upload.parquet").rename(tmp_path / "feed" / "arrived.parquet")
        # The first call may return based on a directory listing that started before the file arrived.
        for _ in range(2):
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(StoredTable(spark, path).read(), [(2, 1, date(2025, 1, 1), 3.0, None)])


def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, path):
    # Synthetic test files; the last one is deliberately malformed.
    input_files = {
        "loan_1.csv": "header\n1;1;250101;9;9;9;A\n",
        "trans_1.csv": "header\n1;1;250101;;;2.5\n1;1;250103;;;2.5\n",
        "trans_2.csv": "header\n\n;1;?\n\t\n",
    }
    (tmp_path / "inbox").mkdir()
    for name, text in input_files.items():
        (tmp_path / "inbox" / name).write_text(text)
        ingest_arriving_files(spark, str(tmp_path / "inbox"), path).awaitTermination()
    expected = [
        ("trans_1.csv", 2, 0, 0, date(2025, 1, 1), date(2025, 1, 3), 5),
        ("trans_2.csv", 2, 2, 2, None, None, 0),
    ]
    assert_rows(summarize_ingested_files(read_ingested(spark, path)), expected)


def test_multi_file_batch_skips_each_header_and_logs_hidden_files(
    spark, tmp_path, path, caplog
):
    (tmp_path / "inbox").mkdir()
    for name in (*(f"trans_{n}.csv" for n in range(9)), "_trans_9.csv"):
        (tmp_path / "inbox" / name).write_text("header\n1\n")
    ingest_arriving_files(spark, str(tmp_path / "inbox"), path).awaitTermination()
    assert_rows(read_ingested(spark, path).select("trans_id"), [(1,)] * 9)
    assert "_trans_9.csv won't be read" in caplog.text
