"""End-to-end tests from file ingestion to feature serving, as one pipeline run and as separate CLI commands."""

from unittest.mock import patch

import pytest

from ledgerfold.cli import main
from ledgerfold.plans.end_to_end import serve_from_files
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.layouts import REQUESTS_SCHEMA
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.feature_store import FeatureStore
from tests.small_bank import ACCOUNT_FEATURES, AS_OF, write_files
from tests.support import Stopped, assert_rows, make_df, instant


def read_served_accounts(store: FeatureStore):
    return (
        store.serving.table("account_metrics")
        .read()
        .drop("feature_timestamp", "run_end")
    )


def run_until_build_step(spark, input_dir: str, database: str) -> None:
    with patch(
        "ledgerfold.plans.end_to_end.build_tables", side_effect=Stopped
    ), pytest.raises(Stopped):
        serve_from_files(spark, input_dir, database, AS_OF)


def test_restart_runs_only_remaining_stages(spark, tmp_path):
    input_dir = write_files(tmp_path / "files")
    run_until_build_step(spark, input_dir, "restarted")
    with patch("ledgerfold.plans.end_to_end.ingest_files") as mock_ingest:
        store = serve_from_files(spark, input_dir, "restarted", AS_OF)
    mock_ingest.assert_not_called()
    assert_rows(read_served_accounts(store), ACCOUNT_FEATURES)
    assert [
        store.serving.table(name).read().count() for name in store.registry.views()
    ] == [5, 3, 4]


def test_restart_reruns_all_stages_when_input_files_change(spark, tmp_path):
    input_dir = write_files(tmp_path / "files")
    run_until_build_step(spark, input_dir, "redelivered")
    (tmp_path / "files" / "account_2.csv").write_text("header\n13;1;MONTHLY;030506\n")
    store = serve_from_files(spark, input_dir, "redelivered", AS_OF)
    assert_rows(
        read_served_accounts(store), [*ACCOUNT_FEATURES, (13, 8276, 0, 0, 0, 0)]
    )


def test_cli_workflow_from_ingestion_to_feature_retrieval_and_serving(
    spark, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return main(
            [*args, "--database", "by_command", "--location", str(tmp_path / "bank")],
            spark,
        )

    assert run_cli("ingest", str(tmp_path / "nowhere")) == run_cli("build") == 2
    assert run_cli("ingest", write_files(tmp_path / "files")) == 0
    assert run_cli("check") == 1
    assert run_cli("build", "--as-of", "2026-01-01") == 0
    assert (
        run_cli("sql", "SELECT count(*) AS loans FROM loan_metrics", "--show", "1") == 0
    )
    assert run_cli("apply") == run_cli("views") == 0
    stdout = capsys.readouterr().out
    assert "FAILED account_date: 1 of 3 rows fail" in stdout and "|4    |" in stdout
    assert "Applied customer_metrics" in stdout and "  loan_age_days bigint" in stdout

    assert run_cli("backfill", "2025-11-15", "2026-01-01", "--monthly") == 0
    requests_path = str(tmp_path / "requests")
    output_path = str(tmp_path / "answers")
    make_df(
        spark, REQUESTS_SCHEMA, [(1, 1, 10, 1003, instant("2025-12-24"))]
    ).write.parquet(requests_path)
    assert run_cli("retrieve", requests_path, output_path, "--history") == 0
    features_df = spark.read.parquet(output_path).select(
        "customer_salary_inflow_30d", "account_tenure_days", "loan_amount"
    )
    assert_rows(features_df, [(1000, 334, None)])

    assert run_cli("publish", "--end", "2025-12-15", "--history") == 0
    assert (
        run_cli(
            "publish", "--end", "2026-01-01", "--incremental", "--start", "2025-01-01"
        )
        == 2
    )
    assert run_cli("publish", "--end", "2026-01-01", "--incremental") == 0
    assert_rows(
        read_served_accounts(FeatureStore(spark, "by_command")), ACCOUNT_FEATURES
    )
    assert run_cli("publish", "--end", "2026-01-01T01:00+01:00", "--key-values") == 0
    assert (
        StoredTable(spark, tmp_path / "bank/serving/key_values").read().count()
        == 5 * 20 + 3 * 5 + 4 * 5
    )

    join_clause = (
        "account_metrics_history h JOIN account_metrics_serving s USING (account_id)"
    )
    assert (
        run_cli(
            "sql",
            f"SELECT count(*), sum(s.account_txn_count_30d) FROM {join_clause}",
            "--show",
            "1",
        )
        == 0
    )
    assert "|6       |10 " in capsys.readouterr().out

    assert run_cli("compact") == run_cli("unused") == 0
    unused_folders = capsys.readouterr().out.splitlines()
    assert unused_folders and all("/serving/" in folder for folder in unused_folders)


def test_ingest_quarantines_lines_with_invalid_dates(spark, tmp_path):
    assert (
        main(
            [
                "ingest",
                write_files(tmp_path / "files"),
                "--quarantine",
                "--database",
                "strict",
            ],
            spark,
        )
        == 0
    )
    quarantine_df = (
        Database(spark, "strict")
        .table("quarantine")
        .select("file_name", "line_no", "reason")
    )
    assert_rows(
        quarantine_df,
        [
            ("account.csv", 4, "bad_date"),
            ("card.csv", 3, "bad_date"),
            ("loan.csv", 4, "bad_date"),
        ],
    )


def test_query_command_writes_parquet_output(spark, odd_bank, odd_folder, tmp_path):
    output_path = str(tmp_path / "loans")
    assert (
        main(["query", "loan_metrics", odd_folder, "--output", output_path], spark) == 0
    )
    assert spark.read.parquet(output_path).count() == odd_bank.loans.count()
