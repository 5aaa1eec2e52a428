"""Distinct client and partner counts, using bitmaps and sketches whose size is bounded regardless of row count."""

from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    trunc,
    xxhash64,
    zeroifnull,
)

from ledgerfold.days import every_day
from ledgerfold.functions.day_bits import (
    DAYS_PER_WORD,
    day_range_mask,
    bitmap_column_names,
)
from ledgerfold.metrics.activity import WINDOW_DAYS
from ledgerfold.metrics.holders import join_to_holders
from ledgerfold.operators.melt import build_label_lookup
from ledgerfold.operators.relational import filter_not_null
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.stored import StoredTable

# HyperLogLog sketches use at most 2^14 registers: 0.8% standard error, and exact at low cardinality.
SKETCH_BITS = 14
# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are first merged into this many groups, so no single task has to read them all.
MERGE_GROUPS = 256


def active_clients(bank: Bank, start_date: date, end_date: date) -> DataFrame:
    """Count clients with a transaction in the trailing 30-day window for each day in the date range.

    Each transaction sets a bit for every day whose window includes it. The bitmaps merge across transactions
    and accounts like sketches, but are smaller and lossless, so the counts are exact.
    """
    dates = every_day(start_date, end_date)
    bitmap_cols = bitmap_column_names(len(dates))
    ledger = bank.ledger((start_date - timedelta(WINDOW_DAYS), end_date))
    per_account = (
        ledger.withColumn("day", datediff("trans_date", lit(start_date)))
        .groupBy("account_id")
        .agg(
            *(
                bit_or(day_range_mask(col("day"), word_index, WINDOW_DAYS + 1)).alias(
                    name
                )
                for word_index, name in enumerate(bitmap_cols)
            )
        )
    )
    by_client = join_to_holders(per_account, bank.dispositions).groupBy("client_id")
    per_day = (
        by_client.agg(array(*map(bit_or, bitmap_cols)).alias("words"))
        .select(posexplode("words").alias("word", "bits"))
        # Most clients share a few bit patterns (e.g. always active), so group first to explode each only once.
        .groupBy("word", "bits")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(DAYS_PER_WORD - 1))))
        .groupBy((col("word") * DAYS_PER_WORD + col("bit")).alias("number"))
        .agg(F.sum(bit_get("bits", "bit") * col("count")).alias("clients"))
    )
    calendar = build_label_lookup(ledger.sparkSession, feature_date=dates).join(
        per_day, "number", "left"
    )
    return calendar.select(
        "feature_date", zeroifnull("clients").alias("active_clients")
    )


def merge_partner_sketches(table: StoredTable, ledger: DataFrame) -> None:
    """Merge the external partners in ``ledger`` into the stored HyperLogLog sketch for each account and month.

    Sketch unions are idempotent, so batches may overlap or be replayed.
    """
    merge_keys = ["account_id", "month"]
    partner_txns = filter_not_null(ledger, "partner_ref").withColumn(
        "month", trunc("trans_date", "month")
    )
    # Hash first, because the sketch would otherwise ignore empty strings.
    sketches = partner_txns.groupBy(merge_keys).agg(
        hll_sketch_agg(xxhash64("partner_ref"), SKETCH_BITS).alias("partners")
    )
    table.merge(
        sketches,
        merge_keys,
        lambda df: df.groupBy(merge_keys).agg(
            hll_union_agg("partners").alias("partners")
        ),
    )


def estimate_partner_counts(sketches: DataFrame) -> DataFrame:
    """Count each account's months with an external partner and estimate its distinct partners across all months."""
    return sketches.groupBy("account_id").agg(
        count("*").alias("month_count"),
        hll_sketch_estimate(hll_union_agg("partners")).alias("partner_count"),
    )


def find_frequent_partners(
    bank: Bank, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find external partners that appear in at least ``min_share`` of transactions with a partner.

    Only one frequent-items sketch per task is shuffled. Counts are accurate to within ``max_error`` of those
    transactions. There are no false negatives, and no partner below ``min_share - 2 * max_error`` is returned.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("The error must be positive and below half the share")
    num_counters = lit(ceil(FREQUENT_ITEMS_ERROR / max_error))
    sketch = call_function("approx_top_k_accumulate", "partner_ref", num_counters)
    merged_sketch = (
        filter_not_null(bank.transactions, "partner_ref")
        .select("partner_ref", (spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark fails to serialize.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
    )
    estimates = merged_sketch.select(
        "rows", inline(call_function("approx_top_k_estimate", "sketch", num_counters))
    )
    heavy_hitters = estimates.filter(
        col("count") >= col("rows") * (min_share - max_error)
    )
    return heavy_hitters.select(
        col("item").alias("partner_ref"), col("count").alias("txn_count")
    )
