"""Predefined queries that build, backfill and maintain the metric tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerfold.days import every_day
from ledgerfold.metrics.build import (
    ACCOUNTS,
    CUSTOMERS,
    LOANS,
    backfill,
    build_tables,
    compute_metric_table,
    get_snapshot_table,
)
from ledgerfold.metrics.nightly import NightlyRefresh
from ledgerfold.metrics.periods import compute_txn_count_periods
from ledgerfold.metrics.restatement import (
    publish_turnover,
    restate_turnover,
    get_restated_rows,
)
from ledgerfold.operators.relational import union_all
from ledgerfold.plans.calendar import AS_OF, HISTORY_START, MONTHLY_SNAPSHOTS
from ledgerfold.quality.profile import summarize_features
from ledgerfold.scratch import scratch_path
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.catalog import create_scratch_database
from ledgerfold.store.definitions import BANK_SERVICE

DAILY_SNAPSHOTS = every_day(date(2025, 12, 1), AS_OF)
REFRESH_NIGHTS = every_day(AS_OF, AS_OF + timedelta(3))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twenty features for every client on the as-of date."""
    return compute_metric_table(Bank.in_folder(spark, data_dir), [AS_OF], CUSTOMERS)


def account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five features for every account on the as-of date."""
    return compute_metric_table(Bank.in_folder(spark, data_dir), [AS_OF], ACCOUNTS)


def loan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five features for every loan on the as-of date."""
    return compute_metric_table(Bank.in_folder(spark, data_dir), [AS_OF], LOANS)


def build_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three metric tables to the catalog and summarize each stored feature."""
    database = create_scratch_database(spark)
    build_tables(spark, database.name, AS_OF, Bank.in_folder(spark, data_dir))
    summaries = []
    for view in BANK_SERVICE.views:
        summary = summarize_features(database.table(view.source), list(view.features))
        summaries.append(summary.select(lit(view.source).alias("table_name"), "*"))
    return union_all(*summaries)


def backfill_account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a month of daily account snapshots and return the stored rows."""
    return _backfill_and_read(spark, data_dir, ACCOUNTS, DAILY_SNAPSHOTS)


def backfill_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of monthly customer snapshots and return the stored rows."""
    return _backfill_and_read(spark, data_dir, CUSTOMERS, MONTHLY_SNAPSHOTS)


def refresh_account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh for four consecutive dates and return the stored snapshots."""
    bank = Bank.in_folder(spark, data_dir)
    refresh = NightlyRefresh(spark, scratch_path(spark, "refresh"))
    for run_date in REFRESH_NIGHTS:
        refresh.run(bank, run_date)
    return refresh.snapshots.read()


def restate_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish point-in-time monthly turnover, restate it for late postings, and return the changed rows."""
    bank = Bank.in_folder(spark, data_dir)
    table = get_snapshot_table(
        spark, scratch_path(spark, "snapshots"), "account_turnover"
    )
    publish_turnover(bank, table, MONTHLY_SNAPSHOTS)
    restate_turnover(bank, table)
    return get_restated_rows(table)


def feature_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily 30-day transaction count as validity intervals."""
    return compute_txn_count_periods(
        Bank.in_folder(spark, data_dir), HISTORY_START, AS_OF
    )


def _backfill_and_read(
    spark: SparkSession, data_dir: str, table_name: str, dates: Sequence[date]
) -> DataFrame:
    tables = backfill(
        spark,
        Bank.in_folder(spark, data_dir),
        scratch_path(spark, "snapshots"),
        dates,
        [table_name],
    )
    return tables[table_name].read()
