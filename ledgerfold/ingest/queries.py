"""Predefined queries that validate, load and correct the bank's source data."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.ingest import corrections
from ledgerfold.ingest.inference import infer_schemas
from ledgerfold.ingest.lines import QUARANTINE, load_and_quarantine_lines
from ledgerfold.ingest.transactions import TransactionTables
from ledgerfold.plans.calendar import AS_OF
from ledgerfold.scratch import scratch_path
from ledgerfold.sources.adhoc import run_statement
from ledgerfold.sources.bank import Bank, read_lines
from ledgerfold.sources.catalog import create_scratch_database

# Pre-aggregate per account to avoid join skew: even the busiest account contributes only a few rows.
LOAD_CHECK_STATEMENT = """
WITH per_account AS (
    SELECT account_id, type, count(*) AS txn_count, sum(amount) AS amount_sum
    FROM bank_trans
    GROUP BY account_id, type
)
SELECT frequency, type, sum(txn_count) AS txn_count, sum(amount_sum) AS amount_sum
FROM per_account LEFT JOIN bank_account USING (account_id)
GROUP BY frequency, type
"""


def adhoc_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a load with a SQL query that aggregates transactions by statement frequency and type."""
    bank = Bank.in_folder(spark, data_dir)
    tables = {f"bank_{table}": bank.raw(table) for table in ("account", "trans")}
    return run_statement(spark, LOAD_CHECK_STATEMENT, tables)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid input lines into typed tables, and return the quarantined lines with their rejection reason."""
    database = create_scratch_database(spark)
    load_and_quarantine_lines(read_lines(spark, data_dir), database)
    return database.table(QUARANTINE)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source column from all its values."""
    return infer_schemas(read_lines(spark, data_dir))


def incremental_trans_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions in one batch per posting month, and summarize the stored tables."""
    tables = TransactionTables(spark, scratch_path(spark, "transactions"))
    tables.load_by_posting_month(Bank.in_folder(spark, data_dir).raw("trans"))
    return tables.summary()


def merge_trans_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transactions, merge the incoming corrections into them, and return the stored rows."""
    table = corrections.store_transactions(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "transactions")
    )
    corrections.apply_transaction_corrections(table, read_lines(spark, data_dir))
    return table.read().select(
        "trans_id", "account_id", "trans_date", "type", "amount", "balance", "action"
    )


def upsert_loan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loan metrics, upsert recomputed metrics for the incoming loans, and return the stored rows."""
    table = corrections.store_loan_metrics(
        Bank.in_folder(spark, data_dir), scratch_path(spark, "loans"), AS_OF
    )
    corrections.apply_loan_corrections(table, read_lines(spark, data_dir))
    return table.read()
