"""Incremental, exactly-once loading of transaction batches into a typed table."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    xxhash64,
)

from ledgerfold.functions.dates import as_day, utc_day
from ledgerfold.functions.totals import total
from ledgerfold.operators.relational import union_all, anti_join
from ledgerfold.operators.sizing import sized_tasks
from ledgerfold.scratch import scratch_path
from ledgerfold.session import run_concurrently
from ledgerfold.sources.bank import ledger
from ledgerfold.sources.stored import StoredTable, by_month

log = logging.getLogger(__name__)

# Each task that partitions a backlog writes one file per month, so it gets this multiple of the usual row count.
_BACKLOG_TASK_FACTOR = 3


class TransactionTables:
    """The ``accepted`` table, partitioned by booking month, and the ``rejected`` table, partitioned by posting month.

    Rows without an account or a valid date are rejected and stored in raw form so that they can be repaired.
    Loads are append-only, so partitions that a batch doesn't touch are left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.accepted = StoredTable(spark, f"{folder}/accepted", by_month("trans_date"))
        self.rejected = StoredTable(spark, f"{folder}/rejected", by_month("posted_at"))

    def create(self, template_df: DataFrame) -> None:
        """Create both tables from the input schema of ``template_df``, so they are readable before the first batch."""
        for table, df in self._split(template_df).items():
            table.create(df.schema)

    def add(self, batch_df: DataFrame) -> None:
        """Append the transactions that aren't stored yet. This operation is idempotent."""
        self._add(batch_df, batch_df.agg(*_batch_stats_aggregates()).first())

    def load_by_posting_month(self, backlog_df: DataFrame) -> None:
        """Load a backlog in one batch per UTC posting month, oldest first.

        Each table records its completed batches, so a restart resumes with the next one. A batch is identified by
        its content, so a month whose rows differ counts as a new batch. The backlog is partitioned in one pass, so
        that no batch has to scan the others. Each task of that pass sorts its rows by month, so the rows are counted
        first to choose the number of tasks.
        """
        self.create(backlog_df)
        staging = StoredTable(
            self.spark, scratch_path(self.spark, "backlog"), by_month("posted_at")
        )
        with sized_tasks(
            backlog_df.sparkSession, backlog_df.count() // _BACKLOG_TASK_FACTOR
        ):
            staging.append(backlog_df)
        monthly_groups = staging.read().groupBy(
            staging.partitioning.label(backlog_df).alias("month")
        )
        checksum = F.sum(
            xxhash64("trans_id", "posted_at").cast("decimal(20, 0)")
        ).alias("checksum")
        for stats in sorted(
            monthly_groups.agg(*_batch_stats_aggregates(), checksum).collect()
        ):
            batch_id = (
                f"{stats.month} ({stats.row_count} rows, checksum {stats.checksum})"
            )
            self._add(staging.read([stats.month]), stats, batch_id)

    def summary(self) -> DataFrame:
        """Return the row count, total amount, late count and maximum id per booking month and for rejected rows.

        A row is late if it was posted after its booking month.
        """
        accepted_df = self.accepted.read()
        rejected_df = self.rejected.read()
        is_late = trunc(utc_day("posted_at"), "month") > col("trans_date")
        combined_df = union_all(
            accepted_df.withColumns(
                {
                    "period": self.accepted.partitioning.label(accepted_df),
                    "is_late": is_late,
                }
            ),
            rejected_df.withColumn("period", lit("rejected")),
        )
        return combined_df.groupBy("period").agg(
            count("*").alias("row_count"),
            total("amount").alias("amount_sum"),
            count_if("is_late").alias("late_count"),
            F.max("trans_id").alias("max_trans_id"),
        )

    def _split(self, batch_df: DataFrame) -> dict[StoredTable, DataFrame]:
        is_invalid = isnull("account_id") | as_day(batch_df, "date").isNull()
        return {
            self.accepted: ledger(batch_df),
            self.rejected: batch_df.filter(is_invalid),
        }

    def _add(
        self, batch_df: DataFrame, stats: Row, batch_id: str | None = None
    ) -> None:
        if stats.row_count:
            splits = self._split(batch_df)
            run_concurrently(
                self.spark,
                lambda table: _append_new_transactions(
                    table, splits[table], stats, batch_id
                ),
                splits,
            )


def _batch_stats_aggregates() -> list[Column]:
    """Return aggregates for a batch's row count and its first and last posting time in microseconds."""
    posted_us = unix_micros("posted_at")
    return [
        count("*").alias("row_count"),
        F.min(posted_us).alias("first_posting"),
        F.max(posted_us).alias("last_posting"),
    ]


def _append_new_transactions(
    table: StoredTable, batch_df: DataFrame, stats: Row, batch_id: str | None
) -> None:
    """Deduplicate the batch, append the rows whose ``trans_id`` isn't in the table, and record the batch as completed.

    Duplicates match in every column, so a stored duplicate has the same posting time and is in the same partition.
    Only those partitions are scanned, and none if the whole batch was posted after the table's high-water mark.
    """
    progress = table.progress()
    completed_batch_ids = progress.get("deliveries", [])
    if batch_id in completed_batch_ids:
        log.info("%s already has the delivery %s", table.path, batch_id)
        return
    new_df = batch_df.distinct()
    high_water_mark = progress.get("last_posting", stats.first_posting - 1)
    if stats.first_posting <= high_water_mark:
        in_overlap = col("posted_at") >= timestamp_micros(lit(stats.first_posting))
        new_df = anti_join(
            new_df,
            table.read(table.partitions_of(batch_df)).filter(in_overlap),
            ["trans_id"],
        )
    batch_ids = [*completed_batch_ids, batch_id] if batch_id else completed_batch_ids
    table.append(
        new_df,
        last_posting=max(high_water_mark, stats.last_posting),
        deliveries=batch_ids,
    )
    table.compact()
