"""Streaming matching of the debit and credit legs of internal bank transfers."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.days import compute_covering_ranges
from ledgerfold.functions.codes import is_credit, is_debit
from ledgerfold.functions.dates import (
    collect_epoch_days,
    to_microseconds,
    epoch_day_bounds,
    in_any_range,
)
from ledgerfold.operators.relational import filter_not_null, skew_join, union_all
from ledgerfold.operators.running import running_min, with_running_aggregates
from ledgerfold.scratch import temporary_copy
from ledgerfold.sources.stored import MergeAggregation, StoredTable, by_month
from ledgerfold.streaming.runner import for_each_new_batch

TOLERANCE = timedelta(hours=1)
# Legs are partitioned by month, and a batch reads only its own and the adjacent partitions.
MAX_TOLERANCE = timedelta(days=28)

_TRANSFER_KEY = ["payer", "payee", "amount"]
_LEG_COLUMNS = ["trans_id", *_TRANSFER_KEY, "posted_at", "is_debit"]
_BEST_MATCH = MergeAggregation(
    _LEG_COLUMNS, {"credit_trans_id": "min(credit_trans_id)"}
)


def extract_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Return the debit and credit legs of internal transfers, both keyed by payer, payee and amount."""
    account_id = col("account_id")
    partner_id = col("partner_id")
    return (
        filter_not_null(transactions, "account_id", "partner_id", "amount")
        .filter(is_debit() | is_credit())
        .select(
            "trans_id",
            when(is_debit(), account_id).otherwise(partner_id).alias("payer"),
            when(is_debit(), partner_id).otherwise(account_id).alias("payee"),
            "amount",
            "posted_at",
            is_debit().alias("is_debit"),
        )
    )


def match_legs(legs: DataFrame, tolerance: timedelta = TOLERANCE) -> DataFrame:
    """Add to each debit the lowest ID among credits with the same transfer key posted within ``tolerance`` of it.

    Joining debits to credits would be quadratic for a burst of identical transfers. Instead, time is split into
    buckets as wide as a debit's tolerance window, so each window covers a suffix of one bucket and a prefix of the
    next. A forward and a backward running minimum over each bucket then match all debits at once.
    """
    tolerance_us = to_microseconds(tolerance)
    debit_flag = col("is_debit")
    direction = col("direction")
    # Position each credit at its posting time, and each debit at the window bound that the scan reaches last.
    scan_time_us = unix_micros("posted_at") + when(
        debit_flag, direction.cast("bigint") * tolerance_us
    ).otherwise(0)
    bucketed_df = legs.withColumn("direction", explode(lit([1, -1]))).withColumns(
        {
            "slot": scan_time_us - pmod(scan_time_us, 2 * tolerance_us + 1),
            "position": direction * scan_time_us,
        }
    )
    running_min_df = with_running_aggregates(
        bucketed_df,
        [*_TRANSFER_KEY, "slot", "direction"],
        ["position", "is_debit", "trans_id"],
        {"lowest_credit": running_min(when(~debit_flag, col("trans_id")))},
    )
    return _BEST_MATCH.apply(
        running_min_df.withColumn(
            "credit_trans_id", when(debit_flag, col("lowest_credit"))
        )
    )


class TransferMatcher:
    """Maintains a table of transfer legs, partitioned by posting month, with each debit's best match so far.

    A debit is written immediately, even if unmatched, and updated when a better credit arrives. There is no
    watermark, so late legs are never dropped and none remain buffered when the stream ends.
    """

    def __init__(
        self, spark: SparkSession, path: str, tolerance: timedelta = TOLERANCE
    ):
        if not timedelta(0) <= tolerance <= MAX_TOLERANCE:
            raise ValueError(
                f"The tolerance must lie between 0 and {MAX_TOLERANCE}, not {tolerance}"
            )
        self.table = StoredTable(spark, path, by_month("posted_at"), _BEST_MATCH)
        self.tolerance = tolerance

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that matches transfers in a transaction feed."""
        legs = extract_transfer_legs(feed)
        self.table.create(
            legs.withColumn("credit_trans_id", lit(None).cast("bigint")).schema
        )
        return for_each_new_batch(legs, self.table, self._add_batch, trigger_interval)

    def debits(self) -> DataFrame:
        """Return all stored debits with their ``credit_trans_id``, which is null while unmatched."""
        debits = self.table.read().filter("is_debit").drop("posted_at", "is_debit")
        return debits.withColumnsRenamed(
            {"trans_id": "debit_trans_id", "payer": "account_id", "payee": "partner_id"}
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new legs and any stored debits for which the batch contains a better credit."""
        if not self.table.partitions():
            with temporary_copy(batch_df.distinct()) as legs:
                self.table.fold_in(match_legs(legs, self.tolerance), batch_id=batch_id)
            return
        with temporary_copy(batch_df) as incoming_df, temporary_copy(
            self._stored_legs_near(incoming_df)
        ) as stored_df:
            matched_df = match_legs(
                union_all(incoming_df, stored_df.select(_LEG_COLUMNS)).distinct(),
                self.tolerance,
            )
            self.table.fold_in(matched_df.subtract(stored_df), batch_id=batch_id)

    def _stored_legs_near(self, batch_df: DataFrame) -> DataFrame:
        """Read stored legs with the batch's transfer keys and nearby posting times, skipping files for other days."""
        tolerance_us = to_microseconds(self.tolerance)
        margin_days = math.ceil(self.tolerance / timedelta(1))
        day_ranges = compute_covering_ranges(
            batch_df.agg(collect_epoch_days("posted_at")).first()[0],
            margin_days,
            margin_days,
        )
        posted_us = unix_micros("posted_at")
        probe_times = array(
            *(
                timestamp_micros(posted_us + offset)
                for offset in (-tolerance_us, 0, tolerance_us)
            )
        )
        probe_df = batch_df.select(
            *_TRANSFER_KEY, explode(probe_times).alias("posted_at")
        )

        stored_df = self.table.read(self.table.partitions_of(probe_df), folded=False)
        stored_df = stored_df.filter(
            in_any_range(
                col("posted_at"),
                (epoch_day_bounds(*day_range) for day_range in day_ranges),
            )
        )
        time_bucket = posted_us - pmod(posted_us, 2 * tolerance_us + 1)
        join_keys = [*_TRANSFER_KEY, "slot"]
        probe_keys_df = (
            probe_df.withColumn("slot", time_bucket).select(join_keys).distinct()
        )
        return _BEST_MATCH.apply(
            skew_join(
                stored_df.withColumn("slot", time_bucket),
                probe_keys_df,
                join_keys,
                "inner",
            )
        )
