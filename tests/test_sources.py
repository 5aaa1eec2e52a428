"""Reading the bank's tables, and the tables, databases and scratch space that jobs write to."""

import json
import logging
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerfold.folders import Journal
from ledgerfold.scratch import scratch_path, temporary_copy
from ledgerfold.sources.adhoc import run_statement
from ledgerfold.sources.bank import FIRST_DAY
from ledgerfold.sources.catalog import Database, create_scratch_database
from ledgerfold.sources.stored import (
    MergeAggregation,
    StoredTable,
    by_date,
    by_hash,
    by_month,
)
from ledgerfold.sources.upkeep import maintain_table
from tests.support import (
    Stopped,
    assert_rows,
    get_executed_plan,
    make_df,
    replaced,
    collect_sorted_rows,
    settings,
    stopped_after,
)

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 5)
SCHEMA = "id bigint, day date, n bigint"
ROWS = [(1, JANUARY, 10), (2, JANUARY, 20), (3, FEBRUARY, 30), (4, None, 40)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path / "a table", by_month("day"))
    stored_table.overwrite(make_df(spark, SCHEMA, ROWS), step=1)
    return stored_table


def test_reopened_table_restores_partitioning_and_progress(spark, table):
    reopened = StoredTable(spark, table.path)
    assert reopened.partitioning == by_month("day")
    assert reopened.partitions() == ["2025-01", "2025-02", "undated"]
    assert reopened.progress() == {"step": 1}
    assert_rows(reopened.read(), ROWS)
    assert_rows(reopened.read(["2025-02", "1999-01"]), [ROWS[2]])


def test_interrupted_write_leaves_rows_and_progress_unchanged(spark, table):
    with stopped_after(0):
        table.overwrite(make_df(spark, SCHEMA, [(9, MARCH, 90)]), step=2)
    assert_rows(table.read(), ROWS)
    assert table.progress() == {"step": 1}
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=2025-03"
    ]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_df(spark, SCHEMA, []))
    assert_rows(snapshot_df, ROWS)
    assert_rows(table.read(), [])


def test_upsert_moves_row_without_rewriting_unaffected_partitions(spark, table):
    unaffected_files = table.read(["2025-02", "undated"]).inputFiles()
    table.upsert(make_df(spark, SCHEMA, [(1, MARCH, None), (5, JANUARY, 50)]), ["id"])
    assert_rows(table.read(), [(1, MARCH, None), *ROWS[1:], (5, JANUARY, 50)])
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_merge_combines_changes_with_existing_rows(spark, table):
    unaffected_files = table.read(["2025-02"]).inputFiles()
    changes_df = make_df(spark, SCHEMA, [(1, JANUARY, 1), (5, MARCH, 5)])
    table.merge(
        changes_df,
        ["id"],
        lambda df: df.groupBy("id", "day").agg(F.sum("n").alias("n")),
    )
    assert_rows(table.read(), [(1, JANUARY, 11), *ROWS[1:], (5, MARCH, 5)])
    assert table.read(["2025-02"]).inputFiles() == unaffected_files


def test_compaction_merges_appended_files_without_changing_rows(spark, table):
    table.append(make_df(spark, SCHEMA, [(5, JANUARY, 50)]))
    table.compact(max_folders=1)
    assert len(table.read(["2025-01"]).inputFiles()) == 1
    assert_rows(table.read(), [*ROWS, (5, JANUARY, 50)])


def test_changes_are_merged_on_read_and_compaction_skips_large_folder(spark, tmp_path):
    table = StoredTable(
        spark,
        tmp_path,
        by_month("day"),
        MergeAggregation(["id", "day"], {"n": "sum(n)"}),
    )
    table.fold_in(make_df(spark, SCHEMA, [(n, JANUARY, 1) for n in range(5000)]))
    base_files = table.read().inputFiles()
    database = create_scratch_database(spark).name
    table.expose_as(database, "totals")
    for _ in range(3):
        table.fold_in(make_df(spark, SCHEMA, [(0, JANUARY, 10), (0, MARCH, 1)]))
        table.compact(max_folders=2)
    for df in (StoredTable(spark, tmp_path).read(), spark.table(f"{database}.totals")):
        assert_rows(
            df.filter("id < 2"), [(0, JANUARY, 31), (0, MARCH, 3), (1, JANUARY, 1)]
        )
    assert (
        set(base_files) < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 3
    )


def test_repartition_increases_bucket_count(spark, table):
    table.repartition(by_hash(spark, "id", buckets=1000))
    reopened = StoredTable(spark, table.path)
    assert reopened.partitioning.buckets == 1000 and len(reopened.partitions()) == 4
    assert_rows(reopened.read(), ROWS)


def test_catalog_view_reflects_every_write_and_excludes_replaced_rows(spark, table):
    database = create_scratch_database(spark).name
    table.expose_as(database, "current")
    other_writer = StoredTable(spark, table.path)
    snapshot_df = spark.table(f"{database}.current")
    other_writer.upsert(make_df(spark, SCHEMA, [(1, MARCH, 11)]), ["id"])
    assert_rows(spark.table(f"{database}.current"), [(1, MARCH, 11), *ROWS[1:]])
    assert_rows(snapshot_df, ROWS)
    other_writer.replace(
        table.partitions()[:3],
        make_df(spark, f"{SCHEMA}, note string", [(5, MARCH, 5, "a")]),
    )
    assert_rows(
        spark.table(f"{database}.current"), [(4, None, 40, None), (5, MARCH, 5, "a")]
    )
    other_writer.overwrite(make_df(spark, SCHEMA, []))
    assert_rows(spark.table(f"{database}.current"), [])
    assert table.read_all_files().count() == 7


def test_maintenance_vacuums_replaced_rows_after_retention_period(spark, table):
    table.upsert(make_df(spark, SCHEMA, ROWS[:1]), ["id"])
    table.append(make_df(spark, SCHEMA, [(5, FEBRUARY, 50)]))
    live_rows = [*ROWS, (5, FEBRUARY, 50)]
    snapshot_df = table.read()
    (unrelated_file := Path(table.path, "data", "notes.txt")).write_text(
        "not the table's"
    )
    with stopped_after(0):
        maintain_table(table, timedelta(0))
    assert_rows(table.read(), live_rows)

    maintain_table(table, timedelta(hours=1))
    assert_rows(snapshot_df, live_rows)
    report = maintain_table(table, timedelta(0))
    assert (
        report.after.files == 3
        and report.after.size < report.before.size
        and not report.left_to_remove
    )
    assert_rows(table.read_all_files(), live_rows)
    files = table.read().inputFiles()
    assert maintain_table(table, timedelta(0)) == (report.after, report.after, [])
    assert table.read().inputFiles() == files and unrelated_file.exists()


def test_maintenance_reports_but_does_not_delete_folders_from_earlier_runs(
    spark, table, monkeypatch
):
    monkeypatch.setattr("ledgerfold.folders._own_subfolders", set())
    table.overwrite(make_df(spark, SCHEMA, []))
    assert len(maintain_table(table, timedelta(0)).left_to_remove) == 3
    assert_rows(table.read_all_files(), ROWS)


def test_append_rejects_incompatible_schema(spark, table):
    with pytest.raises(ValueError, match="n bigint"):
        table.append(make_df(spark, "id bigint, day date, n string", []))


def test_append_rejects_reserved_partition_column_name(spark, table):
    with pytest.raises(ValueError, match="reserved"):
        table.append(make_df(spark, f"{SCHEMA}, part int", []))


def test_date_filter_prunes_partitions(spark, tmp_path):
    daily_table = StoredTable(spark, tmp_path, by_date("day"))
    daily_table.overwrite(make_df(spark, SCHEMA, ROWS[:3]))
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(
        daily_table.read().filter(col("day") == FEBRUARY)
    )
    assert_rows(daily_table.read(), ROWS[:3])


def test_journal_returns_latest_record_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    for number in range(1, 11):
        journal.append({"number": number}, after=journal.latest())
        assert Journal(spark, tmp_path).latest() == {"number": number}
    with pytest.raises(FileExistsError):
        journal.append({"number": 0}, after={"number": 9})


def test_multi_table_overwrite_is_atomic(spark):
    database = create_scratch_database(spark)
    assert database.overwrite({"order": spark.range(2), "other": spark.range(3)}) == {
        "order": 2,
        "other": 3,
    }
    with stopped_after(0):
        database.overwrite({"order": spark.range(5), "other": spark.range(5)})
    assert [database.table(name).count() for name in ("order", "other")] == [2, 3]
    assert len(database.unused_folders()) == 2


def test_interrupted_catalog_update_completes_on_read(spark):
    database = create_scratch_database(spark)
    database.overwrite({"a": spark.range(1), "b": spark.range(1)})
    with patch.object(Database, "_point_catalog", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        database.overwrite({"a": spark.range(2), "b": spark.range(2)})
    reopened = Database(spark, database.name)
    assert [reopened.table(name).count() for name in ("a", "b")] == [2, 2]


def test_overwrite_recreates_catalog_table_only_on_schema_change(spark):
    database = create_scratch_database(spark)
    database.overwrite({"a": spark.range(1)})
    assert spark.table(f"{database.name}.a").count() == 1
    with patch.object(spark.catalog, "createTable", side_effect=Stopped):
        database.overwrite({"a": spark.range(2)})
    assert spark.table(f"{database.name}.a").count() == 2
    database.overwrite({"a": spark.range(1).toDF("renamed")})
    assert spark.table(f"{database.name}.a").columns == ["renamed"]


def test_second_catalog_discovers_tables_and_sees_updates(spark, tmp_path):
    location = str(tmp_path / "bank's tables")
    for row_count in (4, 5):
        Database(spark, "first_catalog", location).overwrite(
            {"numbers": spark.range(row_count)}
        )
        assert (
            Database(spark, "second_catalog", location).table("numbers").count()
            == row_count
        )
    assert (tmp_path / "bank's tables" / "versions").is_dir()


def test_run_statement_binds_tables_and_parameters_and_logs_summary(
    spark, tmp_path, caplog
):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(json.dumps({"parameters": {"least": 3}}))
    statement = "SELECT id, id * 2 AS twice FROM numbers WHERE id >= :least"
    with caplog.at_level(logging.INFO, "ledgerfold"):
        assert_rows(
            run_statement(spark, statement, {"numbers": spark.range(4)}, settings_file),
            [(3, 6)],
        )
    assert "2 columns" in caplog.text and "'least': 3" in caplog.text


@pytest.mark.parametrize("first", [date(2025, 12, 2), FIRST_DAY, date(1990, 1, 1)])
def test_date_range_selects_same_ledger_rows_for_string_and_date_columns(
    odd_bank, first
):
    date_range = (first, date(2026, 1, 1))
    typed_bank = replaced(
        odd_bank, trans=odd_bank.transactions.withColumnRenamed("trans_date", "date")
    )
    expected = collect_sorted_rows(
        odd_bank.ledger().filter(col("trans_date").between(*date_range))
    )
    assert expected
    assert_rows(odd_bank.ledger(date_range), expected)
    assert_rows(typed_bank.ledger(date_range), expected)


def test_ledger_scan_pushes_down_date_filter_and_prunes_columns(spark, odd_bank):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            odd_bank.ledger((date(2025, 12, 31), date(2026, 1, 1))).select("amount")
        )
    assert "In(date, [251231,260101])" in plan
    assert "ReadSchema: struct<account_id:bigint,date:string,amount:double>" in plan


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "test")


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with temporary_copy(spark.range(3)) as df:
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert folder.parent.exists() and not folder.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
