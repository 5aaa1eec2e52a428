"""Predefined queries for feature registration, retrieval, serving and maintenance."""

from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from ledgerfold.analytics.clients import find_inactive_clients
from ledgerfold.functions.totals import round_to_cents
from ledgerfold.metrics.activity import compute_max_debits, compute_transaction_counts
from ledgerfold.metrics.build import (
    ACCOUNTS,
    CUSTOMERS,
    backfill,
    build_tables,
    compute_metric_table,
    compute_metric_tables,
)
from ledgerfold.metrics.rules import CURRENT_RULES, MetricRules
from ledgerfold.metrics.turnover import upsert_postings, get_turnover_table
from ledgerfold.plans.calendar import AS_OF, MONTHLY_SNAPSHOTS
from ledgerfold.scratch import materialize, scratch_path
from ledgerfold.sources.bank import Bank, read_requests
from ledgerfold.sources.catalog import create_scratch_database
from ledgerfold.sources.layouts import TABLE_SCHEMAS
from ledgerfold.sources.upkeep import maintain_table
from ledgerfold.store.comparison import get_changed_values, compare_with_history
from ledgerfold.store.declarations import Declarations, read_declarations
from ledgerfold.store.definitions import (
    ACCOUNT_VIEW,
    ACTIVITY_VIEW,
    BANK_SERVICE,
    CUSTOMER_VIEW,
)
from ledgerfold.store.erasure import ERASURE_KEYS, erase_clients
from ledgerfold.store.feature_store import FeatureStore
from ledgerfold.store.history import (
    add_features,
    expire_history,
    store_activity,
    store_history,
)
from ledgerfold.store.on_demand import compute_request_time_features
from ledgerfold.store.registry import Registry
from ledgerfold.store.retrieval import get_service_features, get_view_features
from ledgerfold.store.serving import ServingTables
from ledgerfold.store.views import FEATURE_TIMESTAMP, FeatureService

SERVING_START = date(2025, 6, 1)
SERVING_END = date(2025, 12, 15)
INCREMENTAL_RUN_ENDS = (date(2025, 7, 1), date(2025, 10, 1), AS_OF)
RETENTION_CUTOFF = date(2025, 10, 1)
SCORING_FEATURES = (
    ("customer_metrics", "customer_net_cashflow_30d"),
    ("customer_metrics", "customer_salary_inflow_30d"),
    ("account_metrics", "account_avg_balance_30d"),
    ("loan_metrics", "loan_paid_installment_ratio"),
)
RESTATED_FROM = INACTIVE_SINCE = date(2025, 10, 1)
EXAMPLE_DECLARATIONS = Path(__file__).parent / "examples" / "latest_entries.toml"

# Join the account-level tables first so the much larger history table is joined only once.
REGIONAL_ACTIVITY_STATEMENT = """
WITH accounts AS (
    SELECT account_id, a3 AS region, account_txn_count_30d AS served_txn_count
    FROM account
    LEFT JOIN account_metrics_serving USING (account_id)
    LEFT JOIN district ON district_id = a1
)
SELECT feature_date, region, count(*) AS account_count, sum(account_txn_count_30d) AS txn_count,
       avg(account_avg_balance_30d) AS avg_balance, sum(served_txn_count) AS served_txn_count
FROM account_metrics_history JOIN accounts USING (account_id)
GROUP BY feature_date, region
"""


def apply_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and register the three views and their service, and return the customer view's rows."""
    bank = Bank.in_folder(spark, data_dir)
    sources = {
        view.source: compute_metric_table(bank, [AS_OF], view.source)
        for view in BANK_SERVICE.views
    }
    registry = Registry(spark, scratch_path(spark, "registry"))
    registry.apply(Declarations.of(BANK_SERVICE), lambda source: sources[source.name])
    view = registry.views()[CUSTOMER_VIEW.name]
    return view.conform(sources[view.source])


def historical_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve point-in-time account activity features for each request from the history table."""
    history = store_activity(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "history")
    )
    return get_view_features(
        read_requests(spark, data_dir).drop("client_id", "loan_id"),
        ACTIVITY_VIEW,
        history.read(),
    )


def feature_service_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve all 30 features as of each request's timestamp from a year of stored monthly snapshots."""
    return get_service_features(
        read_requests(spark, data_dir),
        BANK_SERVICE,
        _build_monthly_history(spark, data_dir),
    )


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of monthly snapshots and publish each entity's latest in the serving range as key-value rows."""
    sources = _build_monthly_history(spark, data_dir)
    serving = ServingTables(spark, scratch_path(spark, "serving"), BANK_SERVICE)
    return serving.publish_key_values(sources, SERVING_START, SERVING_END)


def materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the account serving table in three incremental runs."""
    view = ACTIVITY_VIEW.only("account_txn_count_30d", "account_txn_amount_sum_30d")
    history = store_activity(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "history"), view
    ).read()
    serving = ServingTables(
        spark, scratch_path(spark, "serving"), FeatureService("activity", (view,))
    )
    for end in INCREMENTAL_RUN_ENDS:
        serving.catch_up({view.source: history}, end)
    return serving.table(view.name).read()


def online_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current features and look up the four scoring features for each request's entities."""
    serving = ServingTables(spark, scratch_path(spark, "serving"), BANK_SERVICE)
    serving.publish(
        compute_metric_tables(Bank.in_folder(spark, data_dir), [AS_OF]), AS_OF, AS_OF
    )
    features_df = serving.lookup(read_requests(spark, data_dir), SCORING_FEATURES)
    return features_df.drop("client_id", "account_id", "loan_id", "event_timestamp")


def serving_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish account activity through mid-December and compare the served values with history on the as-of date."""
    history = store_activity(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "history")
    ).read()
    serving = ServingTables(
        spark,
        scratch_path(spark, "serving"),
        FeatureService("activity", (ACTIVITY_VIEW,)),
    )
    serving.publish({ACTIVITY_VIEW.source: history}, None, SERVING_END)
    return compare_with_history(
        ACTIVITY_VIEW, serving.table(ACTIVITY_VIEW.name).read(), history, AS_OF
    )


def changed_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer features that changed since the previous day, as key-value rows for an online store."""
    snapshot_dates = (AS_OF - timedelta(1), AS_OF)
    tables = backfill(
        spark,
        Bank.in_folder(spark, data_dir),
        scratch_path(spark, "history"),
        snapshot_dates,
        [CUSTOMERS],
    )
    previous_df, current_df = (
        CUSTOMER_VIEW.conform(tables[CUSTOMERS].read([day.isoformat()]))
        for day in snapshot_dates
    )
    return get_changed_values(CUSTOMER_VIEW, previous_df, current_df)


def request_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's account features from transactions posted at or before its timestamp."""
    return compute_request_time_features(
        read_requests(spark, data_dir), Bank.in_folder(spark, data_dir).transactions
    )


def expire_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire account activity history that cannot match any request at or after the retention cutoff."""
    history = store_activity(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "history")
    )
    return expire_history(ACTIVITY_VIEW, history, RETENTION_CUTOFF, retain=timedelta(0))


def extend_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store four months of one feature, backfill the maximum debit for the last two, and return the full history."""
    bank = Bank.in_folder(spark, data_dir)
    view = ACTIVITY_VIEW.only("account_txn_count_30d")
    history = store_history(
        view,
        compute_transaction_counts(bank, MONTHLY_SNAPSHOTS[-4:]),
        scratch_path(spark, "history"),
    )
    extended_view = add_features(
        view,
        history,
        compute_max_debits(bank, MONTHLY_SNAPSHOTS[-2:]),
        account_max_debit_30d="float",
    )
    return extended_view.conform(history.read(), "feature_date").drop(FEATURE_TIMESTAMP)


def user_view_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user-defined views, update them in the shared and a private registry, and retrieve the shared version."""
    database = create_scratch_database(spark).name
    declarations = read_declarations(EXAMPLE_DECLARATIONS, data_dir)
    shared_store = FeatureStore(spark, database, "latest_entries")
    shared_store.apply(declarations)
    declarations = declarations.edited(
        "last_entry", features={"amount": "float", "balance": "float"}, ttl=timedelta(7)
    )
    shared_store.apply(declarations)
    private_declarations = declarations.edited("last_entry", ttl=timedelta(1)).edited(
        "last_loan", ttl=timedelta(1)
    )
    FeatureStore(spark, database, private=scratch_path(spark, "private")).apply(
        private_declarations
    )

    requests = read_requests(spark, data_dir).drop("client_id", "loan_id")
    return shared_store.historical_features(requests, full_names=True).drop(
        "account_id", "event_timestamp"
    )


def sql_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and publish point-in-time account snapshots, restate the recent ones, and report by region in SQL."""
    bank = Bank.in_folder(spark, data_dir)
    database = create_scratch_database(spark)
    database.overwrite({table: bank.raw(table) for table in ("account", "district")})
    store = FeatureStore(spark, database.name, ACCOUNT_VIEW.name, from_history=True)
    store.backfill(
        MONTHLY_SNAPSHOTS,
        bank=bank,
        names=[ACCOUNTS],
        rules=MetricRules(hide_unposted=True),
    )
    store.apply(Declarations((ACCOUNT_VIEW,)))
    store.publish(None, AS_OF)

    restated_dates = [day for day in MONTHLY_SNAPSHOTS if day >= RESTATED_FROM]
    store.backfill(
        restated_dates, recompute=True, bank=bank, names=[ACCOUNTS], rules=CURRENT_RULES
    )
    store.publish(None, AS_OF)
    return store.sql(REGIONAL_ACTIVITY_STATEMENT)


def compact_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily turnover in four upserts, run table maintenance, and count live and physical rows per month."""
    bank = Bank.in_folder(spark, data_dir)
    table = get_turnover_table(spark, scratch_path(spark, "turnover"))
    for start, end in pairwise([None, *INCREMENTAL_RUN_ENDS, None]):
        upsert_postings(table, bank, start, end)

    month = trunc("trans_date", "month").alias("month")
    counts_before = materialize(
        table.read_all_files().groupBy(month).agg(count("*").alias("rows_before"))
    )
    maintain_table(table, retain=timedelta(0))
    counts_after = (
        table.read_all_files().groupBy(month).agg(count("*").alias("rows_after"))
    )
    sum_exprs = F.sum("txn_count").alias("txn_count"), round_to_cents(
        F.sum("amount_sum")
    ).alias("amount_sum")
    live_totals = (
        table.read().groupBy(month).agg(count("*").alias("live_rows"), *sum_exprs)
    )
    return live_totals.join(counts_before, "month").join(counts_after, "month")


def erase_client_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source and metric tables, erase long-inactive clients, and count removed and kept rows per table."""
    bank = Bank.in_folder(spark, data_dir)
    database = create_scratch_database(spark)
    database.overwrite(
        {table: bank.raw(table) for table in ERASURE_KEYS if table in TABLE_SCHEMAS}
    )
    build_tables(spark, database.name, AS_OF)
    result = erase_clients(
        spark, database.name, find_inactive_clients(bank, INACTIVE_SINCE)
    )
    report = {
        "table_name": [
            f"bank_{table}" if table in TABLE_SCHEMAS else table
            for table in result.kept_rows
        ],
        "removed_rows": list(result.removed_rows.values()),
        "kept_rows": list(result.kept_rows.values()),
    }
    return spark.createDataFrame(pa.table(report))


def _build_monthly_history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = backfill(
        spark,
        Bank.in_folder(spark, data_dir),
        scratch_path(spark, "history"),
        MONTHLY_SNAPSHOTS,
    )
    return {name: table.read() for name, table in tables.items()}
