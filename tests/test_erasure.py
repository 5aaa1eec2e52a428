"""Tests for erasing client data from every table in a database."""

from datetime import date

import pytest

from ledgerfold.metrics.build import compute_metric_tables
from ledgerfold.plans.end_to_end import serve_from_files
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.catalog import create_scratch_database
from ledgerfold.store.erasure import erase_clients
from tests.small_bank import AS_OF, write_files
from tests.support import assert_rows, make_df, collect_sorted_rows, stopped_after


@pytest.fixture
def store(spark, tmp_path):
    return serve_from_files(
        spark,
        write_files(tmp_path / "files"),
        create_scratch_database(spark).name,
        AS_OF,
    )


@pytest.fixture
def clients(spark):
    """Return the client IDs to erase. Client 4 is the sole owner of account 12 and shares account 11."""
    return make_df(spark, "client_id bigint", [(4,), (4,), (None,), (99,)])


def test_restarted_erasure_removes_all_client_data_and_keeps_shared_accounts(
    spark, store, clients
):
    database = store.database
    store.backfill([date(2025, 12, 1)], names=["account_metrics"])
    store.serving.publish_key_values(store.sources(), None, AS_OF)
    with stopped_after(2):
        erase_clients(spark, database.name, clients)
    result = erase_clients(spark, database.name, clients)
    assert result.removed_rows == dict.fromkeys(result.kept_rows, 1) | {
        "disp": 2,
        "trans": 0,
    }
    assert (
        len(result.kept_rows) == 10
        and not result.left_to_remove
        and not store.unused_folders()
    )

    on_disk = {
        name: table.read_all_files() for name, table in store.stored_tables().items()
    }
    for name in ("account_metrics_history", "account_metrics_serving"):
        assert_rows(on_disk[name].select("account_id"), [(10,), (11,)])
    assert on_disk["key_values_serving"].count() == 4 * 20 + 2 * 5 + 3 * 5
    for name, recomputed_df in compute_metric_tables(
        Bank(database.table), [AS_OF]
    ).items():
        assert_rows(database.table(name), collect_sorted_rows(recomputed_df))
    assert not any(erase_clients(spark, database.name, clients).removed_rows.values())


def test_files_from_earlier_runs_are_reported_but_not_deleted(
    spark, store, clients, monkeypatch
):
    monkeypatch.setattr("ledgerfold.folders._own_subfolders", set())
    remaining_folders = erase_clients(
        spark, store.database.name, clients
    ).left_to_remove
    assert len(remaining_folders) == 10 + 3 and sorted(remaining_folders) == sorted(
        store.unused_folders()
    )
