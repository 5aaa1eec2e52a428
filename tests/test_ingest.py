"""Tests for file ingestion, line validation, and transaction loads and corrections. All input is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from ledgerfold.ingest import corrections
from ledgerfold.ingest.files import (
    ingest_files,
    build_layout_report,
    build_load_report,
    read_transactions,
    warn_on_layout_mismatch,
)
from ledgerfold.ingest.lines import validate_lines, load_and_quarantine_lines
from ledgerfold.ingest.transactions import TransactionTables
from ledgerfold.sources.catalog import Database, create_scratch_database
from ledgerfold.sources.delimited import Delivery
from ledgerfold.sources.layouts import LINES_SCHEMA
from tests.small_bank import AS_OF, TABLES, write_files
from tests.support import (
    assert_rows,
    make_bank,
    make_df,
    instant,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stopped_after,
)


def make_lines_df(spark, table: str, *lines: str):
    rows = [
        (number, table, f"{table}.csv", number, line)
        for number, line in enumerate(("header", *lines), 1)
    ]
    return make_df(spark, LINES_SCHEMA, rows)


def make_raw_transactions_df(spark, *transactions: tuple):
    rows = [
        {
            "trans_id": trans_id,
            "account_id": 1,
            "date": trans_date,
            "amount": 10,
            "posted_at": instant(posted_at),
        }
        for trans_id, trans_date, posted_at in transactions
    ]
    return make_bank(spark, trans=rows).raw("trans")


def test_ingest_reports_all_missing_files_before_writing(spark, tmp_path):
    (tmp_path / "loan.csv").write_text("header\n")
    with pytest.raises(
        FileNotFoundError, match="account, card, client, disp, district, order, trans"
    ):
        ingest_files(spark, str(tmp_path), "never_created")
    assert not spark.catalog.databaseExists("never_created")


def test_ingest_writes_typed_tables_idempotently(spark, tmp_path):
    input_dir = write_files(tmp_path / "files")
    for _ in range(2):
        assert ingest_files(spark, input_dir, "loaded") == {
            table: len(rows) for table, rows in TABLES.items()
        }
    cards_df = Database(spark, "loaded").table("card")
    assert_rows(
        cards_df, [(100, 1, "classic", instant("2025-11-07")), (101, 4, "gold", None)]
    )
    report = collect_sorted_rows(build_load_report(spark, "loaded"))
    assert (
        len(report) == 55
        and ("trans", "date", 7, 0, 6) in report
        and ("loan", "date", 4, 1, 3) in report
    )


def test_malformed_lines_keep_parseable_fields(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "header",
        '1;2;030506;"DEBIT ";"";1.50;-2;;;"a\\";" ž; 🙂 ";250101 10:00:00',
        "   ",
        "x;2;250229;CREDIT;;n/a",
        "3;;;;;;;;;;;250101;surplus",
    ]
    (tmp_path / "trans_a b+c%[1].csv").write_text(
        "\n".join(lines), encoding="utf-8", newline="\r\n"
    )
    posted_at = instant("2025-01-01 10:00")
    expected = [
        (
            1,
            2,
            date(2003, 5, 6),
            "DEBIT ",
            None,
            1.5,
            -2,
            None,
            None,
            "a\\",
            " ž; 🙂 ",
            posted_at,
        ),
        (None, 2, None, "CREDIT", *[None] * 8),
        (3, *[None] * 11),
    ]
    assert_rows(
        read_transactions(spark, str(tmp_path)),
        [("trans_a b+c%[1].csv", *row) for row in expected],
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "client.csv").write_text(
        "header\n" + "".join(f"{client_id};700101;1\n" for client_id in range(300))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        clients = (
            Delivery(spark, str(tmp_path))
            .read("client")
            .orderBy("line_order")
            .collect()
        )
    assert [client.client_id for client in clients] == list(range(300))


def test_default_read_uses_single_scan_without_join_or_shuffle(spark, tmp_path):
    plan = get_physical_plan(
        Delivery(spark, write_files(tmp_path / "files"))
        .read("loan")
        .drop("file_name", "line_order")
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_lines_are_numbered_per_file_and_globally(spark, tmp_path):
    files = {
        "loan_1.csv": ["header", "", *map(str, range(200))],
        "loan_2.csv": ["header", " last "],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="\r\n")
    ordered_lines = [
        ("loan", name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows(
            Delivery(spark, tmp_path).lines(["loan"]),
            [(n, *line) for n, line in enumerate(ordered_lines, 1)],
        )


def test_newest_only_keeps_latest_record_per_id(spark, tmp_path):
    input_dir = write_files(tmp_path / "files")
    database = create_scratch_database(spark)
    (tmp_path / "files" / "order_2.csv").write_text(
        "header\n1;10;X;1;\n1;10;Y;2;\n;10;Z;3;\n"
    )
    ingest_files(spark, input_dir, database.name, newest_only=True)
    assert_rows(
        database.table("order").select("order_id", "amount"), [(1, 2), (2, 50), (3, 25)]
    )


def test_files_are_read_in_natural_sort_order(spark, tmp_path):
    input_dir = write_files(tmp_path / "files")
    database = create_scratch_database(spark)
    for number in (2, 10, 9):
        (tmp_path / "files" / f"loan_{number}.csv").write_text(
            f"header\n1000;10;250705;{number}\n"
        )
    ingest_files(spark, input_dir, database.name, newest_only=True)
    assert_rows(
        database.table("loan").filter("loan_id = 1000").select("amount"), [(10,)]
    )


def test_every_non_blank_line_is_read_and_accepted_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "header",
        "1;700101;1",
        "\t",
        "",
        "  ",
        "\x01",
        "header",
        "#2;700101;1",
        ";;",
    ]
    for number in range(6):
        (tmp_path / f"client_{number}.csv").write_text("\n".join(lines), newline="\r\n")
    delivery = Delivery(spark, tmp_path)
    clients_df = delivery.read("client")
    assert clients_df.sparkSession is spark and clients_df.count() == 6 * 6
    counts = load_and_quarantine_lines(
        delivery.lines(["client"]), create_scratch_database(spark)
    )
    assert (counts["client"], counts["quarantine"]) == (6 * 1, 6 * 5)


@pytest.mark.parametrize(
    "name", ["_trans_2.csv", ".trans.csv", "trans/_late", "trans/large.csv/.part-1"]
)
def test_read_fails_on_hidden_file_spark_would_skip(spark, tmp_path, name):
    (tmp_path / "trans" / "large.csv").mkdir(parents=True)
    for allowed_name in ("trans_1.csv", "trans/_SUCCESS"):
        (tmp_path / allowed_name).write_text("")
    read_transactions(spark, tmp_path)
    (tmp_path / name).write_text("header\n1\n")
    with pytest.raises(ValueError, match=name):
        read_transactions(spark, tmp_path)


def test_reads_partitioned_directories_written_by_spark(spark, tmp_path):
    names = ["_trans_2.csv", ".a b+c%=[1]:é.csv"]
    files_df = make_df(
        spark,
        "table_name string, file_name string, text string",
        [("trans", n, "header\n7") for n in names],
    )
    files_df.write.partitionBy("table_name", "file_name").text(str(tmp_path / "files"))
    loaded_df = read_transactions(spark, tmp_path / "files")
    assert_rows(
        loaded_df.select("file_name", "trans_id"), [(name, 7) for name in names]
    )


def test_by_header_resolves_columns_per_file(spark, tmp_path, caplog):
    input_dir = write_files(tmp_path / "files")
    database = create_scratch_database(spark)
    drifted_csv = 'AMOUNT;"Order_Id";account_to;account_id;k_symbol\n2.5;7;87144583;10;\n-0;8;;10;FEE;surplus\n0;9\n'
    (tmp_path / "files" / "order_2.csv").write_text(drifted_csv)
    (tmp_path / "files" / "client_2.csv").write_text("client_id\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "70"}):
        ingest_files(spark, input_dir, database.name, by_header=True)
    assert sorted(
        database.table("order").filter("order_id > 2").collect(),
        key=lambda row: row.order_id,
    ) == [
        ("order.csv", 3, 12, "AB-3", 25, None, {}),
        ("order_2.csv", 7, 10, None, 2.5, None, {"account_to": "87144583"}),
        ("order_2.csv", 8, 10, None, 0, "FEE", {"account_to": None}),
        ("order_2.csv", 9, None, None, 0, None, {"account_to": None}),
    ]
    report_df = build_layout_report(spark, input_dir, database.name).filter(
        col("file_name").endswith("_2.csv")
    )
    expected = [
        ("amount", 1, "moved", 3, 0, 2),
        ("order_id", 2, "moved", 3, 0, 3),
        ("account_to", 3, "extra", 3, 2, 1),
        ("account_id", 4, "moved", 3, 1, 1),
        ("k_symbol", 5, "same", 3, 2, 1),
        ("partner_ref", None, "missing", 3, 3, 0),
        ("client_id", 1, "same", 0, 0, 0),
        *((name, None, "missing", 0, 0, 0) for name in ("birth_number", "district_id")),
    ]
    assert_rows(report_df.drop("table_name", "file_name"), expected)
    warn_on_layout_mismatch(spark, input_dir)
    assert (
        caplog.text.count("another header") == 2
        and "in order_2.csv, account_id is moved" in caplog.text
    )


def test_validation_reports_first_error_per_line(spark):
    # The malformed lines are synthetic.
    errors = {
        "1;2;250101;1;1;1;A": (None, None),
        ";x;250101": ("field_count", None),
        '"";x;?;1;1;1;A': ("missing_id", "loan_id"),
        "1;2;?;1;1e2; 1;A": ("bad_number", "duration"),
        "1;;250229;;;;": ("bad_date", "date"),
    }
    validated_df = validate_lines(make_lines_df(spark, "loan", *errors, "  "))
    assert_rows(
        validated_df.select("line", "reason", "column_name"),
        [(line, *error) for line, error in errors.items()],
    )


def test_each_line_is_either_accepted_or_quarantined(spark):
    lines_df = make_lines_df(spark, "account", '1;2;"a;b";030506', "2;x;;").union(
        make_lines_df(spark, "unknown", "1")
    )
    database = create_scratch_database(spark)
    assert load_and_quarantine_lines(lines_df, database) == dict.fromkeys(TABLES, 0) | {
        "account": 1,
        "quarantine": 1,
    }
    assert_rows(database.table("account"), [(1, 2, "a;b", date(2003, 5, 6))])
    assert_rows(
        database.table("quarantine"),
        [(3, "account", "account.csv", 3, "bad_number", "district_id", "2;x;;")],
    )


def test_deduplicates_transactions_across_deliveries(spark, tmp_path):
    tables = TransactionTables(spark, tmp_path)
    first_batch = [(1, "250105", "2025-01-05"), (2, "?", "2025-01-06")]
    tables.add(make_raw_transactions_df(spark, *first_batch, *first_batch))
    january_files = tables.accepted.read().inputFiles()
    tables.add(make_raw_transactions_df(spark, (3, "250301", "2025-03-01")))
    tables.add(
        make_raw_transactions_df(spark, *first_batch, (4, "250302", "2025-01-01"))
    )
    assert_rows(
        tables.summary(),
        [("2025-01", 1, 10, 0, 1), ("2025-03", 2, 20, 0, 4), ("rejected", 1, 10, 0, 2)],
    )
    assert tables.accepted.read(["2025-01"]).inputFiles() == january_files


def test_interrupted_load_resumes_and_reloads_months_with_new_rows(spark, tmp_path):
    backlog = [
        (1, "250105", "2025-01-05"),
        (2, "250131", "2025-02-01"),
        (3, "?", "2025-02-02"),
    ]
    # Two commits create the tables and two load January, so February is committed to only one table.
    with stopped_after(5):
        TransactionTables(spark, tmp_path).load_by_posting_month(
            make_raw_transactions_df(spark, *backlog)
        )
    tables = TransactionTables(spark, tmp_path)
    tables.load_by_posting_month(make_raw_transactions_df(spark, *backlog))
    assert_rows(tables.summary(), [("2025-01", 2, 20, 1, 2), ("rejected", 1, 10, 0, 3)])
    completed_deliveries = [
        name.partition(",")[0] for name in tables.accepted.progress()["deliveries"]
    ]
    assert completed_deliveries == ["2025-01 (1 rows", "2025-02 (2 rows"]

    tables.load_by_posting_month(
        make_raw_transactions_df(spark, *backlog, (4, "250220", "2025-02-20"))
    )
    assert_rows(tables.accepted.read().select("trans_id"), [(1,), (2,), (4,)])


def test_loads_distinct_deliveries_with_same_month_and_size_but_skips_replay(
    spark, tmp_path
):
    tables = TransactionTables(spark, tmp_path)
    first_df, second_df = (
        make_raw_transactions_df(spark, *((n, "250305", "2025-03-05") for n in ids))
        for ids in ((1, 2), (3, 4))
    )
    tables.load_by_posting_month(first_df)
    tables.load_by_posting_month(second_df)
    assert_rows(tables.accepted.read().select("trans_id"), [(1,), (2,), (3,), (4,)])
    files = tables.accepted.read().inputFiles()
    progress = tables.accepted.progress()
    tables.load_by_posting_month(first_df)
    assert (tables.accepted.read().inputFiles(), tables.accepted.progress()) == (
        files,
        progress,
    )


def test_corrections_are_atomic_and_idempotent(spark, tmp_path):
    table = corrections.store_transactions(
        make_bank(spark, trans=TABLES["trans"][:2] * 2), str(tmp_path)
    )
    lines_df = make_lines_df(
        spark,
        "trans",
        "1;10;251201;;;7;;;;;;",
        "1;10;251130;;;;;;;;;",
        "3;10;?;;;9;;;;;;",
        "2;10;250101",
    )

    def read_stored_transactions():
        return table.read().select("trans_id", "trans_date", "amount", "action")

    with stopped_after(0):
        corrections.apply_transaction_corrections(table, lines_df)
    unchanged_row = (2, date(2025, 12, 2), 500, "kept")
    assert_rows(
        read_stored_transactions(),
        [(1, date(2025, 12, 1), 1000, "kept"), unchanged_row],
    )
    expected = [
        (1, date(2025, 11, 30), None, "replaced"),
        unchanged_row,
        (3, None, 9, "inserted"),
    ]
    for _ in range(2):
        corrections.apply_transaction_corrections(table, lines_df)
        assert_rows(read_stored_transactions(), expected)


def test_loan_corrections_use_stored_feature_date(spark, tmp_path):
    table = corrections.store_loan_metrics(
        make_bank(spark, **TABLES), str(tmp_path), AS_OF
    )
    corrections.apply_loan_corrections(
        table, make_lines_df(spark, "loan", "1002;12;251202;600;4;150;C")
    )
    assert_rows(
        table.read().filter(col("action") != "kept"),
        [(1002, AS_OF, 30, 600, 4, 150, 0.25, "replaced")],
    )
    assert table.read().count() == 4
