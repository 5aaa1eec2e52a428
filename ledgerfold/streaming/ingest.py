"""Exactly-once streaming ingestion of transactions into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.functions.totals import total
from ledgerfold.ingest.transactions import TransactionTables
from ledgerfold.sources.delimited import Delivery, mark_headers, parse_lines
from ledgerfold.sources.stored import StoredTable
from ledgerfold.streaming.runner import (
    append_batches,
    get_batch_limit_options,
    create_stream_writer,
)


def ingest_arriving_files(
    spark: SparkSession,
    input_dir: str,
    path: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch a directory for transaction files and append their parsed rows and file names to a Parquet table.

    Each batch is committed with its batch ID, so a restart neither loses nor duplicates rows.
    """
    lines = Delivery(spark, input_dir).watch(
        "trans", **get_batch_limit_options(files_per_batch)
    )
    table = StoredTable(spark, path)
    return append_batches(
        lines,
        table,
        lambda batch_df: parse_lines(mark_headers(batch_df), "trans"),
        trigger_interval,
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of all batches committed by ``ingest_arriving_files``."""
    return StoredTable(spark, path).read()


def summarize_ingested_files(ingested_df: DataFrame) -> DataFrame:
    """Return the row count, null ID and date counts, date range and total amount for each ingested file."""
    return ingested_df.groupBy("file_name").agg(
        count("*").alias("row_count"),
        count_if(isnull("trans_id")).alias("null_id_count"),
        count_if(isnull("date")).alias("null_date_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        total("amount").alias("amount_sum"),
    )


def deduplicate_feed(
    feed: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate an at-least-once feed into the ``TransactionTables`` in ``output_dir``.

    Rows are checked against the tables themselves, so duplicates are detected however late they arrive and batch
    replays are idempotent.
    """
    tables = TransactionTables(feed.sparkSession, output_dir)
    tables.create(feed)
    return (
        create_stream_writer(feed, output_dir, trigger_interval)
        .foreachBatch(lambda batch_df, _: tables.add(batch_df))
        .start()
    )
