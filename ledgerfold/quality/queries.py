"""Built-in queries for source data validation and feature monitoring."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerfold.metrics.activity import compute_activity_history
from ledgerfold.metrics.build import CUSTOMERS, compute_metric_table
from ledgerfold.metrics.queries import customer_metrics
from ledgerfold.metrics.rules import HISTORICAL_RULES
from ledgerfold.operators.sizing import sized_tasks
from ledgerfold.plans.calendar import AS_OF, MONTHLY_SNAPSHOTS
from ledgerfold.quality.audit import audit_and_publish
from ledgerfold.quality.distributions import (
    compute_correlations,
    estimate_quantiles,
    compute_population_stability,
)
from ledgerfold.quality.expectations import check_expectations, find_orphans
from ledgerfold.quality.freshness import (
    compute_coverage_by_ttl,
    compute_monthly_snapshot_error,
)
from ledgerfold.quality.ledger import compute_posting_delays, reconcile_balances
from ledgerfold.quality.profile import profile_columns
from ledgerfold.quality.signal import compute_default_signal
from ledgerfold.scratch import materialize
from ledgerfold.session import read_settings
from ledgerfold.sources.bank import Bank, read_requests
from ledgerfold.sources.catalog import create_scratch_database
from ledgerfold.sources.layouts import TABLE_SCHEMAS
from ledgerfold.store.definitions import ACTIVITY_VIEW, CUSTOMER_FEATURES

CANDIDATE_TTL_DAYS = (1, 7, 30, 90)
DRIFT_BASELINE = date(2025, 7, 1)
# These features depend on current loan status, so they would cause target leakage.
OUTCOME_FEATURES = ("customer_loan_count_active", "customer_total_loan_amount_active")


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the eight raw source tables."""
    bank = Bank.in_folder(spark, data_dir)
    return profile_columns(
        {f"bank_{table}": bank.raw(table) for table in TABLE_SCHEMAS}
    )


def source_expectations(
    spark: SparkSession, data_dir: str, settings_file: str | Path | None = None
) -> DataFrame:
    """Validate the source tables, using the failure threshold from an optional JSON settings file."""
    return check_expectations(
        Bank.in_folder(spark, data_dir), read_settings(settings_file)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that are missing from their parent table."""
    return find_orphans(Bank.in_folder(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries whose balance doesn't reconcile with the previous entry."""
    return reconcile_balances(Bank.in_folder(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction posting delays by month."""
    return compute_posting_delays(Bank.in_folder(spark, data_dir))


def audit_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid customer rows, quarantine invalid rows, and return their rule violations."""
    return audit_and_publish(
        customer_metrics(spark, data_dir), create_scratch_database(spark)
    )


def feature_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests would find unexpired account features under each of four candidate TTLs."""
    history = compute_activity_history(Bank.in_folder(spark, data_dir))
    return compute_coverage_by_ttl(
        read_requests(spark, data_dir), ACTIVITY_VIEW, history, CANDIDATE_TTL_DAYS
    )


def feature_staleness_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of monthly snapshots against fresh account features, by snapshot age."""
    return compute_monthly_snapshot_error(
        read_requests(spark, data_dir), Bank.in_folder(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each customer feature over six months."""
    dates = (DRIFT_BASELINE, AS_OF)
    snapshots = materialize(
        compute_metric_table(Bank.in_folder(spark, data_dir), dates, CUSTOMERS)
    )
    baseline, current = (snapshots.filter(col("feature_date") == day) for day in dates)
    return compute_population_stability(baseline, current, list(CUSTOMER_FEATURES))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant customer features."""
    return compute_correlations(
        customer_metrics(spark, data_dir), list(CUSTOMER_FEATURES)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of every customer feature."""
    return estimate_quantiles(
        customer_metrics(spark, data_dir), list(CUSTOMER_FEATURES)
    )


def feature_default_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each customer feature predicts default, using the last monthly snapshot before each loan."""
    bank = Bank.in_folder(spark, data_dir)
    features = [name for name in CUSTOMER_FEATURES if name not in OUTCOME_FEATURES]
    with sized_tasks(spark, bank.clients.count() * len(MONTHLY_SNAPSHOTS)):
        return compute_default_signal(
            bank,
            compute_metric_table(bank, MONTHLY_SNAPSHOTS, CUSTOMERS, HISTORICAL_RULES),
            features,
        )
