"""Client data erasure across source tables and derived feature tables."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, isnotnull, lit

from ledgerfold.metrics.build import ACCOUNTS, CUSTOMERS, LOANS
from ledgerfold.operators.relational import filter_not_null, union_all
from ledgerfold.scratch import materialize
from ledgerfold.session import run_concurrently
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.feature_store import FeatureStore

log = logging.getLogger(__name__)

# Key column that identifies the rows to delete from each table.
ERASURE_KEYS = {
    "client": "client_id",
    "disp": "client_id",
    "card": "disp_id",
    "account": "account_id",
    "loan": "account_id",
    "order": "account_id",
    "trans": "account_id",
    CUSTOMERS: "client_id",
    ACCOUNTS: "account_id",
    LOANS: "loan_id",
}


class ErasureReport(NamedTuple):
    """Removed and kept row counts per catalog table, and folders from earlier runs that still contain erased rows."""

    removed_rows: dict[str, int]
    kept_rows: dict[str, int]
    left_to_remove: list[str]


def erase_clients(
    spark: SparkSession, database: str, clients: DataFrame
) -> ErasureReport:
    """Erase each ``client_id`` with its dispositions, cards and any accounts that have no remaining holder.

    Account deletes cascade to loans, orders and transactions; references in other rows are left unchanged. Features of
    erased entities are deleted from the metric, history and serving tables. Quarantined records are not scanned.

    Catalog tables are overwritten last and together, so retrying an interrupted call still finds every ID to erase.
    Superseded files written by this application are deleted; those from earlier runs are reported for removal.
    """
    store = FeatureStore(spark, database)
    ids_to_erase = _find_ids_to_erase(store.database, clients)
    stored_tables = list(store.stored_tables().values())
    for table in stored_tables:
        _erase_features(store, table, ids_to_erase)

    existing_tables = ERASURE_KEYS.keys() & store.database.table_folders().keys()
    original_dfs = {
        name: store.database.table(name)
        for name in ERASURE_KEYS
        if name in existing_tables
    }
    original_counts = dict(
        zip(
            original_dfs,
            run_concurrently(spark, lambda df: df.count(), original_dfs.values()),
        )
    )
    remaining_dfs = {
        name: _exclude_ids(df, ids_to_erase[ERASURE_KEYS[name]])
        for name, df in original_dfs.items()
    }
    kept_counts = store.database.overwrite(remaining_dfs)

    stale_folders = [
        *store.database.reclaim(),
        *(folder for table in stored_tables for folder in table.reclaim(timedelta(0))),
    ]
    if stale_folders:
        log.warning(
            "The erasure is complete only once %d folders of earlier runs are removed",
            len(stale_folders),
        )
    return ErasureReport(
        {name: original_counts[name] - kept_counts[name] for name in kept_counts},
        kept_counts,
        stale_folders,
    )


def _find_ids_to_erase(database: Database, clients: DataFrame) -> dict[str, DataFrame]:
    """Return the IDs to erase by key column, materialized so Spark can tell if they are small enough to broadcast."""
    client_ids = materialize(
        filter_not_null(clients, "client_id").select("client_id").distinct()
    )
    holders = database.table("disp").join(
        client_ids.withColumn("listed", lit(True)), "client_id", "left"
    )
    account_flags = (
        filter_not_null(holders, "account_id")
        .groupBy("account_id")
        .agg(bool_and(isnotnull("listed")).alias("alone"))
    )
    account_ids = materialize(account_flags.filter("alone").select("account_id"))
    return {
        "client_id": client_ids,
        "disp_id": materialize(holders.filter("listed").select("disp_id")),
        "account_id": account_ids,
        "loan_id": materialize(
            database.table("loan")
            .join(account_ids, "account_id", "left_semi")
            .select("loan_id")
        ),
    }


def _erase_features(
    store: FeatureStore, table: StoredTable, ids_to_erase: dict[str, DataFrame]
) -> None:
    """Rewrite partitions containing erased entities. In the key-value table, ``view_name`` determines the entity type."""
    df = table.read()
    if "entity_id" in df.columns:
        views = [
            view for view in store.registry.views().values() if view.key in ids_to_erase
        ]
        id_dfs = [
            ids_to_erase[view.key]
            .toDF("entity_id")
            .withColumn("view_name", lit(view.name))
            for view in views
        ]
    else:
        id_dfs = [
            ids for column, ids in ids_to_erase.items() if column == df.columns[0]
        ]
    if id_dfs:
        ids = union_all(*id_dfs)
        affected_partitions = table.partitions_of(
            df.join(ids, ids.columns, "left_semi")
        )
        table.replace(
            affected_partitions, _exclude_ids(table.read(affected_partitions), ids)
        )


def _exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, ids.columns, "left_anti").select(df.columns)
