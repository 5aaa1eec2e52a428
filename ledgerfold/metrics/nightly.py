"""Incremental nightly refresh of the 30-day account features, without reprocessing the full ledger."""

from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, zeroifnull

from ledgerfold.functions.dates import to_utc_datetime
from ledgerfold.functions.totals import round_to_cents, total
from ledgerfold.metrics.activity import (
    WINDOW_DAYS,
    account_days,
    aggregate_account_windows,
    combine_account_days,
)
from ledgerfold.metrics.build import get_snapshot_table
from ledgerfold.operators.relational import union_all
from ledgerfold.sources.bank import LAST_DAY, Bank
from ledgerfold.sources.stored import StoredTable


class NightlyRefresh:
    """Maintains the state and snapshot tables of the nightly refresh under one folder.

    ``state`` holds one row per account and day that can still fall into a window, and records the last processed
    date as a watermark. Each run updates the state first and then derives its ``snapshots`` partition from it, so
    a failure between the two steps or a rerun never double-counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.state = StoredTable(spark, f"{folder}/account_days")
        self.snapshots = get_snapshot_table(spark, folder, "account_activity")

    def run(self, bank: Bank, run_date: date) -> None:
        """Write the snapshot for ``run_date`` from the transactions posted by the end of that UTC day."""
        if run_date.isoformat() in self.snapshots.partitions():
            return
        saved_watermark = self.state.progress().get("posted_through")
        watermark = date.fromisoformat(saved_watermark) if saved_watermark else None
        if watermark and run_date < watermark:
            raise ValueError(
                f"The saved state has moved on to {watermark}; {run_date} needs a backfill"
            )
        if run_date != watermark:
            self._advance_state(bank, watermark, run_date)
        snapshot = aggregate_account_windows(
            bank.accounts,
            self.state.read(),
            [run_date],
            total("txn_count").alias("account_txn_count_30d"),
            round_to_cents(total("amount_sum")).alias("account_txn_amount_sum_30d"),
            zeroifnull(avg("closing_balance")).alias("account_avg_balance_30d"),
        )
        self.snapshots.replace([run_date.isoformat()], snapshot)

    def _advance_state(
        self, bank: Bank, watermark: date | None, run_date: date
    ) -> None:
        window_start = run_date - timedelta(WINDOW_DAYS)
        # Keep future-dated transactions too: they belong to the windows of later runs.
        postings = bank.ledger((window_start, LAST_DAY)).filter(
            col("posted_at") < to_utc_datetime(run_date + timedelta(1))
        )
        if watermark:
            postings = postings.filter(
                col("posted_at") >= to_utc_datetime(watermark + timedelta(1))
            )
        daily_totals = account_days(postings, ["txn_count", "amount_sum"])
        if watermark:
            daily_totals = combine_account_days(
                union_all(
                    self.state.read().filter(col("trans_date") >= window_start),
                    daily_totals,
                )
            )
        self.state.overwrite(daily_totals, posted_through=run_date.isoformat())
