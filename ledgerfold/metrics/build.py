"""Build the three metric tables and write them as a single-date catalog snapshot or a date-partitioned history."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.metrics.accounts import compute_account_features, compute_account_totals
from ledgerfold.metrics.customers import compute_customer_features
from ledgerfold.metrics.loans import compute_loan_features
from ledgerfold.metrics.rules import CURRENT_RULES, HISTORICAL_RULES, MetricRules
from ledgerfold.scratch import materialize
from ledgerfold.session import run_concurrently
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.stored import StoredTable, by_date

log = logging.getLogger(__name__)

CUSTOMERS, ACCOUNTS, LOANS = METRIC_TABLES = (
    "customer_metrics",
    "account_metrics",
    "loan_metrics",
)
DATES_PER_BATCH = 32


def compute_metric_tables(
    bank: Bank,
    dates: Sequence[date],
    names: Sequence[str] = METRIC_TABLES,
    rules: MetricRules = CURRENT_RULES,
) -> dict[str, DataFrame]:
    """Return the requested metric tables, each with one row per entity and ``feature_date``.

    If both the customer and account tables are requested, their shared totals are eagerly materialized to
    scratch storage so that the ledger is read only once.
    """
    unknown_names = [name for name in names if name not in METRIC_TABLES]
    if unknown_names:
        raise ValueError(
            f"Unknown metric table {', '.join(unknown_names)}; choose from {', '.join(METRIC_TABLES)}"
        )
    account_totals = (
        compute_account_totals(bank, dates, rules)
        if CUSTOMERS in names or ACCOUNTS in names
        else None
    )
    if CUSTOMERS in names and ACCOUNTS in names:
        account_totals = materialize(account_totals)
    builders = {
        CUSTOMERS: lambda: compute_customer_features(
            bank, account_totals, dates, rules
        ),
        ACCOUNTS: lambda: compute_account_features(account_totals),
        LOANS: lambda: compute_loan_features(bank.loans, dates, rules),
    }
    return {name: builders[name]() for name in names}


def compute_metric_table(
    bank: Bank, dates: Sequence[date], name: str, rules: MetricRules = CURRENT_RULES
) -> DataFrame:
    """Return one metric table. Evaluation is lazy, except for the row counts used to size partitions."""
    return compute_metric_tables(bank, dates, [name], rules)[name]


def build_tables(
    spark: SparkSession,
    database: str,
    as_of: date,
    bank: Bank | None = None,
    rules: MetricRules = CURRENT_RULES,
) -> dict[str, int]:
    """Overwrite a database's three metric tables with the ``as_of`` snapshot and return their row counts.

    Source tables are read from the same database unless ``bank`` is provided. The three tables are
    replaced together, so they always have the same snapshot date.
    """
    target_db = Database(spark, database)
    return target_db.overwrite(
        compute_metric_tables(bank or Bank(target_db.table), [as_of], rules=rules)
    )


def get_snapshot_table(spark: SparkSession, base_path: str, name: str) -> StoredTable:
    """Return a metric table's snapshot history, partitioned by ``feature_date``."""
    return StoredTable(spark, f"{base_path}/{name}", by_date("feature_date"))


def backfill(
    spark: SparkSession,
    bank: Bank,
    base_path: str,
    dates: Sequence[date],
    names: Sequence[str] = METRIC_TABLES,
    *,
    rules: MetricRules = HISTORICAL_RULES,
    recompute: bool = False,
    dates_per_pass: int = DATES_PER_BATCH,
) -> dict[str, StoredTable]:
    """Write point-in-time snapshots of the requested metric tables for the given dates.

    Each batch of dates is computed from one read of its ledger range, then committed. Completed dates are
    skipped unless ``recompute`` is set, so a restart fills in only the missing ones. Partitions for other
    dates are never modified.
    """
    tables = {name: get_snapshot_table(spark, base_path, name) for name in names}
    completed_dates = (
        set()
        if recompute
        else set.intersection(*(set(table.partitions()) for table in tables.values()))
    )
    pending_dates = sorted(
        {day for day in dates if day.isoformat() not in completed_dates}
    )
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        _write_snapshots(
            spark,
            tables,
            compute_metric_tables(bank, batch_dates, names, rules),
            batch_dates,
        )
    return tables


def _write_snapshots(
    spark: SparkSession,
    tables: dict[str, StoredTable],
    snapshots: dict[str, DataFrame],
    dates: list[date],
) -> None:
    partitions = [day.isoformat() for day in dates]
    run_concurrently(
        spark, lambda name: tables[name].replace(partitions, snapshots[name]), tables
    )
    log.info(
        "Stored %s for %d dates through %s", ", ".join(tables), len(dates), dates[-1]
    )
