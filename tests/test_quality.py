"""Tests for data quality checks and monitors, covering behaviour that their reference SQL does not specify."""

import pytest

from ledgerfold.metrics.build import CUSTOMERS, compute_metric_table
from ledgerfold.metrics.queries import customer_metrics
from ledgerfold.quality.audit import QUARANTINE_TABLE, audit_and_publish
from ledgerfold.quality.distributions import (
    compute_correlations,
    estimate_quantiles,
    compute_population_stability,
)
from ledgerfold.quality.expectations import check_expectations
from ledgerfold.quality.ledger import reconcile_balances
from ledgerfold.quality.profile import profile_columns, summarize_features
from ledgerfold.quality.queries import approx_feature_quantiles
from ledgerfold.quality.signal import compute_feature_auc
from ledgerfold.sources.catalog import create_scratch_database
from tests.small_bank import AS_OF, TABLES
from tests.support import assert_rows, make_bank, make_df, collect_sorted_rows


def test_failure_threshold_is_configurable_and_inclusive(spark):
    results_df = check_expectations(
        make_bank(spark, **TABLES), {"allowed_failure_share": 0.25}
    )
    violations_df = results_df.filter("failed_rows > 0").select(
        "rule", "failed_rows", "checked_rows", "passed"
    )
    expected = [
        ("account_date", 1, 3, False),
        ("card_issued", 1, 2, False),
        ("loan_date", 1, 4, True),
        ("loan_total", 1, 4, True),
        ("trans_amount", 1, 7, True),
        ("trans_type", 1, 7, True),
    ]
    assert_rows(violations_df, expected)


def test_rejects_out_of_range_failure_threshold(spark):
    with pytest.raises(ValueError, match="allowed_failure_share"):
        check_expectations(make_bank(spark), {"allowed_failure_share": 5})


def test_reports_include_empty_tables(spark):
    empty_df = make_df(spark, "n int, text string", [])
    assert_rows(
        profile_columns({"t": empty_df}),
        [("t", "n", 0, 0, 0, None, None), ("t", "text", 0, 0, 0, 0, None)],
    )
    assert_rows(summarize_features(empty_df, ["n"]), [("n", 0, 0, None, None, None)])
    assert_rows(estimate_quantiles(empty_df, ["n"], [50]), [("n", 50, 0, None)])
    assert_rows(check_expectations(make_bank(spark)).drop("rule"), [(0, 0, True)] * 11)


def test_reconciliation_reports_only_balance_mismatches(spark):
    assert_rows(
        reconcile_balances(make_bank(spark, **TABLES)),
        [(12, 10, 11, 9999, 11249, -1250)],
    )


def test_audit_publishes_or_quarantines_every_client(spark):
    database = create_scratch_database(spark)
    customers_df = compute_metric_table(make_bank(spark, **TABLES), [AS_OF], CUSTOMERS)
    findings_df = audit_and_publish(customers_df, database)
    assert_rows(
        findings_df,
        [
            (1, "untyped_amount", 50),
            (2, "untyped_amount", 50),
            (3, "negative_age", -28),
        ],
    )
    assert_rows(
        database.table(QUARANTINE_TABLE).select("client_id"), [(1,), (2,), (3,)]
    )
    assert_rows(database.table(CUSTOMERS).select("client_id"), [(4,), (5,)])
    assert database.table(CUSTOMERS).columns == customers_df.columns


def test_psi_detects_drift_only_in_changed_features(spark):
    schema = "steady double, shifted double, appearing double"
    baseline_df = make_df(spark, schema, [(n, n, None) for n in range(100)])
    current_df = make_df(spark, schema, [(n + 1e-9, n + 30, n) for n in range(100)])
    psi = dict(
        collect_sorted_rows(
            compute_population_stability(
                baseline_df, current_df, baseline_df.columns
            ).select("feature", "psi")
        )
    )
    assert (
        psi["steady"] == 0
        and psi["shifted"] > 0.25
        and psi["appearing"] > psi["shifted"]
    )


def test_correlation_drops_nulls_pairwise_and_is_numerically_stable(spark):
    df = make_df(
        spark,
        "a double, b double, c double",
        [(1e9 + 1, 3, 0.1), (1e9 + 2, 2, 0.1), (1e9 + 3, 1, None)],
    )
    assert_rows(
        compute_correlations(df, ["c", "b", "a"]),
        [("a", "b", 3, -1.0), ("a", "c", 2, None), ("b", "c", 2, None)],
    )


def test_feature_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [(True, 3.0, 1.0, 1.0, None), (True, 1.001, 1.0, 2.0, None)]
    rows += [(False, 1.0, 1.0, None, None), (False, 2.0, 1.0, None, None)]
    df = make_df(spark, "bad boolean, a double, b double, c double, d double", rows)
    expected = [
        ("a", 4, 2, 2.5 / 4),
        ("b", 4, 2, 0.5),
        ("c", 2, 2, None),
        ("d", 0, 0, None),
    ]
    assert_rows(compute_feature_auc(df, list("abcd"), "bad"), expected)
