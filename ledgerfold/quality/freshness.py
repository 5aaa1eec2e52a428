"""Feature freshness metrics for choosing a time-to-live (TTL) and a refresh interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    day,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    trunc,
    unix_micros,
    when,
)

from ledgerfold.functions.dates import to_microseconds, utc_day
from ledgerfold.functions.totals import round_to_cents, total
from ledgerfold.metrics.activity import (
    ACCOUNT_DAY_KEYS,
    flow_agg_exprs,
    trailing_window_spec,
)
from ledgerfold.operators.as_of import AsOfRequests
from ledgerfold.operators.relational import filter_not_null, union_all
from ledgerfold.sources.bank import Bank
from ledgerfold.store.retrieval import REQUEST_TIME, require_columns
from ledgerfold.store.views import FEATURE_TIMESTAMP, FeatureView


def compute_coverage_by_ttl(
    requests: DataFrame, view: FeatureView, source: DataFrame, ttl_days: Sequence[int]
) -> DataFrame:
    """Count feature lookup hits and misses for each candidate TTL, with misses broken down by reason.

    Feature age is computed by a single as-of join with no TTL, then compared with each candidate.
    """
    require_columns(requests, [view.key, REQUEST_TIME])
    feature_timestamps = view.only().conform(source)
    joined_df = (
        AsOfRequests(requests, REQUEST_TIME)
        .join(
            feature_timestamps, view.key, FEATURE_TIMESTAMP, daily=view.is_daily(source)
        )
        .rows()
    )
    has_key = isnotnull(view.key) & isnotnull(REQUEST_TIME)
    age_micros = unix_micros(REQUEST_TIME) - unix_micros(FEATURE_TIMESTAMP)

    def build_coverage_struct(days: int) -> Column:
        is_fresh = age_micros <= to_microseconds(timedelta(days))
        return struct(
            lit(days).alias("ttl_days"),
            count_if(~has_key).alias("no_key_count"),
            count_if(has_key & age_micros.isNull()).alias("no_history_count"),
            count_if(is_fresh).alias("hit_count"),
            count_if(~is_fresh).alias("expired_count"),
            (
                avg(when(is_fresh, age_micros)) / to_microseconds(timedelta(hours=1))
            ).alias("mean_hit_age_hours"),
        )

    return joined_df.agg(
        array(*map(build_coverage_struct, ttl_days)).alias("outcomes")
    ).select(inline("outcomes"))


def compute_monthly_snapshot_error(requests: DataFrame, bank: Bank) -> DataFrame:
    """Compare monthly snapshots' 30-day count and sum with the request-date values, by snapshot age in days.

    Requests are counted per account and day. Each account-day adds two probe rows to the account's daily
    activity: one on the request date with sign +1, and one on the first of the month with sign -1. The signed
    sum of their window aggregates is the error.
    """
    by_day = filter_not_null(requests, "account_id", REQUEST_TIME).groupBy(
        "account_id", utc_day(REQUEST_TIME).alias("day")
    )
    signed_dates = stack(lit(2), "day", lit(1), trunc("day", "month"), lit(-1)).alias(
        "trans_date", "sign"
    )
    probes = by_day.agg(count("*").alias("requests")).select("*", signed_dates)
    daily_totals = (
        bank.ledger()
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(*flow_agg_exprs("txn_count", "amount_sum"))
    )
    rolling_totals = union_all(probes, daily_totals).withColumns(
        {
            name: F.sum(name).over(trailing_window_spec())
            for name in ("txn_count", "amount_sum")
        }
    )

    sign, weight = col("sign"), col("requests")
    errors = (
        filter_not_null(rolling_totals, "day")
        .groupBy("account_id", "day", "requests")
        .agg(
            F.abs(total(sign * col("txn_count"))).cast("double").alias("count_error"),
            F.abs(total(sign * round_to_cents(col("amount_sum")))).alias(
                "amount_error"
            ),
        )
    )
    return errors.groupBy((day("day") - 1).alias("age_days")).agg(
        F.sum(weight).alias("request_count"),
        total(weight, col("count_error") > 0).alias("changed_count"),
        (F.sum(weight * col("count_error")) / F.sum(weight)).alias("mean_count_error"),
        (F.sum(weight * col("amount_error")) / F.sum(weight)).alias(
            "mean_amount_error"
        ),
    )
