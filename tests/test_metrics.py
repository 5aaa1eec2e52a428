"""Tests for the metric tables against hand-computed values, and for the jobs that maintain their history."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from ledgerfold.days import every_day
from ledgerfold.metrics import queries
from ledgerfold.metrics.build import (
    ACCOUNTS,
    CUSTOMERS,
    LOANS,
    METRIC_TABLES,
    backfill,
    build_tables,
    compute_metric_table,
    get_snapshot_table,
)
from ledgerfold.metrics.nightly import NightlyRefresh
from ledgerfold.metrics.restatement import (
    publish_turnover,
    restate_turnover,
    get_restated_rows,
)
from ledgerfold.metrics.rules import HISTORICAL_RULES, MetricRules
from ledgerfold.sources.catalog import create_scratch_database
from tests.small_bank import ACCOUNT_FEATURES, AS_OF, TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_bank,
    get_executed_plan,
    instant,
    replaced,
    stopped_after,
)


@pytest.fixture(scope="module")
def bank(spark):
    return make_bank(spark, **TABLES)


def test_customer_metrics_match_expected_values(bank):
    profiles = {
        1: (55, 365, 1, 1, 0, 1, 1, 55),
        2: (None, 365, 1, 0, 1, 0, 0, None),
        3: (-28, 31, 1, 1, 0, 0, 0, None),
        4: (72, 31, 2, 1, 1, 1, 1, None),
        5: (45, None, 0, 0, 0, 0, 0, None),
    }
    shared_account_amounts = (
        3950 / 3,
        1500,
        4,
        850,
        212.5,
        500,
        300,
        200,
        500,
        1,
        2400,
        150,
    )
    amounts = {
        1: shared_account_amounts,
        2: shared_account_amounts,
        3: (300, 300, 1, 0, 0, 0, 0, 0, 0, 1, 120, 0),
        4: (300, 300, 1, 0, 0, 0, 0, 0, 0, 2, 720, 25),
        5: (0,) * 12,
    }
    expected = [
        (client_id, AS_OF, *profiles[client_id], *amounts[client_id])
        for client_id in profiles
    ]
    assert_rows(compute_metric_table(bank, [AS_OF], CUSTOMERS), expected)


def test_account_metrics_match_expected_values(bank):
    assert_rows(
        compute_metric_table(bank, [AS_OF], ACCOUNTS).drop("feature_date"),
        ACCOUNT_FEATURES,
    )


def test_loan_metrics_match_expected_values(bank):
    expected = [
        (1000, 180, 96396, 12, 8033, 0.5),
        (1001, 365, 120, 0, 10, 0.0),
        (1002, None, 600, 60, 10, None),
        (1003, 1, 2400, 24, 100, 1 / 30 / 24),
    ]
    assert_rows(
        compute_metric_table(bank, [AS_OF], LOANS).drop("feature_date"), expected
    )


def test_customer_balance_is_averaged_over_all_account_days(spark):
    closing_balances = [(10, "251210", 100), (10, "251211", 200), (11, "251210", 900)]
    trans = [
        dict(zip(("trans_id", "account_id", "date", "balance"), (n, *row)))
        for n, row in enumerate(closing_balances)
    ]
    bank = make_bank(
        spark,
        client=[(1, None, 1)],
        disp=[(1, 1, 10, "OWNER"), (2, 1, 11, "OWNER")],
        trans=trans,
    )
    assert_rows(
        compute_metric_table(bank, [AS_OF], CUSTOMERS).select(
            "customer_avg_account_balance_30d"
        ),
        [(400,)],
    )


def test_rules_configure_birth_date_parsing_and_active_loan_statuses(bank):
    rules = MetricRules(
        birth_pivot=26, raised_birth_months=True, active_statuses=("B",)
    )
    customers_df = compute_metric_table(bank, [AS_OF], CUSTOMERS, rules).filter(
        col("client_id").isin(2, 3)
    )
    assert_rows(
        customers_df.select("customer_age_years", "customer_total_loan_amount_active"),
        [(55, 96396), (72, 0)],
    )


def test_historical_metrics_are_point_in_time_correct(bank):
    customers_df = compute_metric_table(
        bank, [date(2025, 11, 1)], CUSTOMERS, HISTORICAL_RULES
    ).filter(col("client_id").isin(1, 4))
    actual_df = customers_df.select(
        "client_id",
        "customer_tenure_days",
        "customer_num_cards",
        "customer_loan_count_active",
    )
    assert_rows(actual_df, [(1, 304, 0, 0), (4, None, 1, 2)])


def test_multi_date_metrics_scan_transactions_once_without_sorting(odd_bank):
    plan = get_executed_plan(
        compute_metric_table(odd_bank, every_day(date(2025, 12, 1), AS_OF), CUSTOMERS)
    )
    assert plan.count("FileScan parquet [trans_id") == 1
    assert not any(
        operator in plan
        for operator in ("Window", "SortAggregate", "NestedLoop", "Cartesian", "Python")
    )


def test_rejects_unknown_metric_table(bank):
    with pytest.raises(ValueError, match="card_metrics"):
        compute_metric_table(bank, [AS_OF], "card_metrics")


def test_build_keeps_feature_date_consistent_across_tables(spark, bank):
    database = create_scratch_database(spark)
    next_day = AS_OF + timedelta(1)

    def get_stored_dates():
        return {
            row.feature_date
            for name in METRIC_TABLES
            for row in database.table(name).collect()
        }

    assert build_tables(spark, database.name, AS_OF, bank) == {
        CUSTOMERS: 5,
        ACCOUNTS: 3,
        LOANS: 4,
    }
    with stopped_after(0):
        build_tables(spark, database.name, next_day, bank)
    assert get_stored_dates() == {AS_OF}
    assert build_tables(spark, database.name, next_day, bank) == {
        CUSTOMERS: 5,
        ACCOUNTS: 3,
        LOANS: 4,
    }
    assert get_stored_dates() == {next_day}


def test_backfill_adds_missing_partitions_and_overwrites_only_requested_dates(
    spark, bank, tmp_path
):
    dates = every_day(date(2025, 1, 1), date(2025, 1, 3))
    table = get_snapshot_table(spark, tmp_path, LOANS)
    with stopped_after(1):
        backfill(spark, bank, tmp_path, dates, [LOANS], dates_per_pass=2)
    assert table.partitions() == ["2025-01-01", "2025-01-02"]
    committed_files = table.read().inputFiles()

    backfill(spark, bank, tmp_path, dates, [LOANS])
    assert set(committed_files) < set(table.read().inputFiles())
    bank_with_fewer_loans = make_bank(spark, loan=TABLES["loan"][:2])
    backfill(
        spark, bank_with_fewer_loans, tmp_path, dates[1:2], [LOANS], recompute=True
    )
    assert_rows(table.read().groupBy("feature_date").count(), zip(dates, (2, 1, 2)))


def test_nightly_refresh_is_incremental_and_recovers_from_interruptions(
    spark, odd_bank, odd_folder, tmp_path
):
    first_date, *later_dates = queries.REFRESH_NIGHTS
    NightlyRefresh(spark, tmp_path).run(odd_bank, first_date)
    for commit_count, run_date in zip((0, 1, 1), later_dates):
        incremental_bank = replaced(
            odd_bank,
            trans=odd_bank.raw("trans").filter(
                col("posted_at") >= instant(str(run_date))
            ),
        )
        with stopped_after(commit_count):
            NightlyRefresh(spark, tmp_path).run(incremental_bank, run_date)
        for _ in range(2):
            NightlyRefresh(spark, tmp_path).run(incremental_bank, run_date)
    assert_matches_sql(
        NightlyRefresh(spark, tmp_path).snapshots.read(),
        queries.refresh_account_metrics,
        odd_folder,
    )
    with pytest.raises(ValueError, match="backfill"):
        NightlyRefresh(spark, tmp_path).run(odd_bank, first_date - timedelta(1))


def test_restatement_is_idempotent_and_updates_only_snapshots_with_late_data(
    spark, tmp_path
):
    postings = [
        (10, 5, "2026-01-01 23:59:59"),
        (10, 7, "2026-01-02"),
        (11, 9, "2025-12-31"),
    ]
    trans = [
        {
            "trans_id": n,
            "account_id": account_id,
            "date": "251230",
            "amount": amount,
            "posted_at": instant(posted_at),
        }
        for n, (account_id, amount, posted_at) in enumerate(postings)
    ]
    bank = make_bank(spark, account=TABLES["account"], trans=trans)
    table = get_snapshot_table(spark, tmp_path, "turnover")
    publish_turnover(bank, table, [AS_OF])
    for _ in range(2):
        restate_turnover(bank, table)
    assert_rows(
        table.read().drop("feature_date"),
        [(10, 1, 5, 2, 12), (11, 1, 9, 1, 9), (12, 0, 0, 0, 0)],
    )
    assert_rows(get_restated_rows(table), [(10, AS_OF, 1, 2, 5, 12)])
