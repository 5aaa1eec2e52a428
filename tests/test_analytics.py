"""Tests for edge cases in the analytics features and for the accuracy of approximate aggregations."""

import statistics
from datetime import date

import pytest

from ledgerfold.analytics import balances, payments, queries, reach
from ledgerfold.analytics.origination import build_origination_features
from ledgerfold.sources.stored import StoredTable, by_month
from tests.support import (
    assert_rows,
    make_bank,
    instant,
    collect_sorted_rows,
    get_sample_dir,
    settings,
    fetch_sql_rows,
)


def entries(columns: str, rows, **defaults) -> list[dict]:
    """Build transaction rows with sequential IDs, defaulting to account 1."""
    return [
        {"trans_id": n, "account_id": 1, **defaults, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows)
    ]


def test_statements_forward_fill_balance_through_empty_months(spark):
    trans = entries(
        "date balance",
        [("250110", None), ("250210", 5), ("250220", None), ("250401", 8)],
    )
    statements_df = balances.build_monthly_statements(make_bank(spark, trans=trans))
    expected = [(1, 1, None, None), (2, 2, None, 5), (3, 0, 5, 5), (4, 1, 5, 8)]
    assert_rows(
        statements_df.selectExpr(
            "month(month)", "txn_count", "opening_balance", "closing_balance"
        ),
        expected,
    )


def test_overdraft_ends_on_first_non_negative_closing_balance(spark):
    balance_rows = [
        ("250101", -9),
        ("250101", 1),
        ("250105", -2),
        ("250108", -7),
        ("250120", 0),
        ("250201", -1),
    ]
    overdrafts_df = balances.find_overdraft_periods(
        make_bank(spark, trans=entries("date balance", balance_rows))
    )
    assert_rows(
        overdrafts_df,
        [
            (1, date(2025, 1, 5), date(2025, 1, 20), 15, -7),
            (1, date(2025, 2, 1), None, None, -1),
        ],
    )


def test_dormancy_ignores_interest_postings(spark):
    txn_rows = [
        (1, "251002", "CARD", 5),
        (1, "251231", "BANK", 6),
        (1, "260102", "CARD", 7),
        (2, "251003", None, 8),
    ]
    accounts = [
        {"account_id": n, "date": day}
        for n, day in enumerate(["200101", "200101", "251201", "?"], 1)
    ]
    bank = make_bank(
        spark,
        account=accounts,
        trans=entries("account_id date operation balance", txn_rows),
    )
    expected = [
        (1, date(2025, 10, 2), 91, 6, 0, False),
        (4, None, None, None, 0, False),
    ]
    assert_rows(balances.find_dormant_accounts(bank, date(2026, 1, 1)), expected)


def test_recurring_debits_count_distinct_months_not_transactions(spark):
    debits = [("rent", day) for day in ("250105", "250205", "251205")] + [
        ("coffee", "250105")
    ] * 5
    bank = make_bank(
        spark, trans=entries("partner_ref date", debits, type="DEBIT", amount=9)
    )
    assert_rows(
        payments.find_recurring_debits(bank, 2025),
        [(1, "rent", 9, 3, date(2025, 12, 5), False)],
    )


def test_baseline_stddev_is_numerically_stable_for_large_amounts(spark):
    amounts = [1e9 + n for n in range(12)]
    debits = [(f"2501{n // 2 + 1:02}", amount) for n, amount in enumerate(amounts)] + [
        ("250201", 1e9 + 30)
    ]
    [outlier] = payments.find_outlier_debits(
        make_bank(spark, trans=entries("date amount", debits, type="DEBIT"))
    ).collect()
    assert (outlier.trans_id, outlier.baseline_count) == (12, 12)
    assert outlier.baseline_stddev == pytest.approx(statistics.stdev(amounts))


def test_origination_features_use_only_transactions_dated_and_posted_before_loan(spark):
    included = [
        ("250101", instant("2025-01-01"), 1),
        ("250331", instant("2025-03-31 23:59:59"), 2),
    ]
    excluded = [
        ("241231", instant("2025-01-01"), 4),
        ("250331", instant("2025-04-01"), 8),
    ]
    excluded += [("250401", instant("2025-03-01"), 16)]
    trans = entries("date posted_at amount", included + excluded, type="CREDIT")
    bank = make_bank(
        spark, trans=trans, loan=[{"loan_id": 1, "account_id": 1, "date": "250401"}]
    )
    assert_rows(
        build_origination_features(bank).select("txn_count", "credit_amount"), [(2, 3)]
    )


def test_distinct_partners_are_estimated_within_five_percent(spark):
    data_dir = get_sample_dir("sf0.01")
    exact_sql = """SELECT account_id, count(DISTINCT date[:4]), count(DISTINCT partner_ref) FROM $ledger
        WHERE partner_ref IS NOT NULL GROUP BY account_id"""
    estimates = collect_sorted_rows(queries.approx_distinct_partners(spark, data_dir))
    for estimate, expected in zip(
        estimates, fetch_sql_rows(data_dir, exact_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2] == pytest.approx(expected[2], rel=0.05)


def test_partner_sketches_do_not_double_count_overlapping_batches(spark, tmp_path):
    table = StoredTable(spark, tmp_path, by_month("month"))
    txn_rows = [("250101", "A"), ("250102", ""), ("250103", "a"), ("250201", "A")]
    for batch in (txn_rows[:2], txn_rows[1:]):
        reach.merge_partner_sketches(
            table, make_bank(spark, trans=entries("date partner_ref", batch)).ledger()
        )
    assert_rows(reach.estimate_partner_counts(table.read()), [(1, 2, 3)])


def test_finds_frequent_partners_in_long_tail_distribution(spark):
    partners = (
        [f"rare {n}" for n in range(34_641)]
        + ["heavy"] * 5000
        + ["just heavy"] * 200
        + ["too light"] * 159
    )
    actual = dict(
        collect_sorted_rows(
            reach.find_frequent_partners(
                make_bank(spark, trans=entries("partner_ref", zip(partners)))
            )
        )
    )
    assert actual == pytest.approx(
        {"heavy": 5000, "just heavy": 200}, abs=len(partners) * 0.0005
    )


def test_frequent_partners_use_exact_matching_and_handle_empty_partitions(
    spark, odd_folder
):
    counts_sql = "SELECT partner_ref, count(*) FROM bank_trans WHERE partner_ref IS NOT NULL GROUP BY partner_ref"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            queries.approx_heavy_partners(spark, odd_folder),
            fetch_sql_rows(odd_folder, counts_sql),
        )
    assert_rows(reach.find_frequent_partners(make_bank(spark)), [])
