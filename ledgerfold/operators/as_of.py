"""Point-in-time (as-of) join that avoids a per-key cross product of requests and history.

Both sides are unioned into one timeline per key, with a single shuffle and no fan-out, and each request is matched
to the latest preceding history row. Keys that are hot on either side are split.
"""

import math
from collections.abc import Sequence
from copy import copy
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    isnull,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from ledgerfold.days import compute_covering_ranges
from ledgerfold.functions.dates import (
    TIME_TYPES,
    as_instant,
    collect_epoch_days,
    to_microseconds,
    epoch_day_bounds,
)
from ledgerfold.operators.relational import filter_not_null, row_hash, union_all
from ledgerfold.operators.running import running_max, with_running_aggregates

# Maximum number of requests to broadcast, at two 8-byte hashes each.
MAX_BROADCAST_REQUESTS = 1_000_000


class AsOfRequests:
    """The request side of a chain of point-in-time joins. Requests are counted once, eagerly, on construction."""

    def __init__(self, requests: DataFrame, time_col: str):
        dtype = dict(requests.dtypes)[time_col]
        if dtype not in TIME_TYPES:
            raise ValueError(
                f"The request time {time_col} must be a timestamp or a date, not {dtype}"
            )
        # History rows have a null _request, so they sort before requests with the same timestamp. Using a hash
        # also allows a burst of requests with the same key and timestamp to be split.
        self._asked = requests.withColumns(
            {"_time": as_instant(requests, time_col), "_request": row_hash(requests)}
        )
        self._answered = self._asked
        self._count, self._days = self._asked.agg(
            count("*"), collect_epoch_days("_time")
        ).first()

    def rows(self) -> DataFrame:
        """Return the requests with all columns joined so far."""
        return self._answered.drop("_time", "_request")

    def reach(self, ttl: timedelta) -> list[tuple[Column, Column]]:
        """Return time ranges covering every request's ``ttl`` lookback. History outside them can be skipped."""
        return [
            epoch_day_bounds(*day_range)
            for day_range in compute_covering_ranges(
                self._days, math.ceil(ttl / timedelta(1)), 0
            )
        ]

    def join(
        self,
        history: DataFrame,
        key: str,
        timestamp_col: str,
        ttl: timedelta | None = None,
        *,
        daily: bool = False,
        hidden: Sequence[str] = (),
    ) -> "AsOfRequests":
        """Join each request to the latest history row for its key at or before the request time.

        The joined columns are null if there is no such row or it is more than ``ttl`` older than the request. All
        values come from one row, so nulls are never forward-filled. Timestamp ties resolve to the greatest row,
        making the result deterministic. Set ``daily`` if the history has at most one row per key and day, to skip
        hot-key detection on it. The ``hidden`` columns act only as tie-breakers and are dropped from the output.
        """
        value_cols = [
            timestamp_col,
            *(
                column
                for column in history.columns
                if column not in (key, timestamp_col)
            ),
        ]
        conflicting_cols = [
            column for column in value_cols if column in self._answered.columns
        ]
        if conflicting_cols:
            raise ValueError(
                f"The requests already have the column {', '.join(conflicting_cols)}"
            )
        packed_history = filter_not_null(history, key, timestamp_col).select(
            col(key).alias("_entity"),
            col(timestamp_col).alias("_time"),
            struct(*value_cols).alias("_row"),
        )
        # Partition null-key requests by their hash so they don't all land in one task.
        partition_keys = {
            "_entity": col(key),
            "_stray": when(isnull(key), col("_request")),
        }
        base_requests, enriched_requests = (
            requests.withColumns(partition_keys)
            for requests in (self._asked, self._answered)
        )
        can_prune = ttl is not None and self._count <= MAX_BROADCAST_REQUESTS
        timeline = with_running_aggregates(
            union_all(
                enriched_requests,
                (
                    _prune_history(packed_history, base_requests, ttl)
                    if can_prune
                    else packed_history
                ),
            ),
            list(partition_keys),
            ["_time", "_request"],
            {"_latest": running_max("_row")},
            sample_from=(
                base_requests if daily else union_all(base_requests, packed_history)
            ),
            row_count=self._count if daily else None,
        )
        latest = col("_latest")
        if ttl is not None:
            latest = when(
                unix_micros("_time") - unix_micros(latest[timestamp_col])
                <= to_microseconds(ttl),
                latest,
            )
        joined_df = (
            filter_not_null(timeline, "_request")
            .withColumn("_latest", latest)
            .select("*", "_latest.*")
        )
        result = copy(self)
        result._answered = joined_df.drop(*partition_keys, "_row", "_latest", *hidden)
        return result


def _prune_history(
    history: DataFrame, requests: DataFrame, ttl: timedelta
) -> DataFrame:
    """Keep history rows that may match a request: those in its ``ttl``-wide time bucket or the previous one."""
    bucket_width = max(to_microseconds(ttl), 1)
    time_micros = unix_micros("_time")
    entity = col("_entity").try_cast(history.schema["_entity"].dataType)
    bucket_start = time_micros - pmod(time_micros, bucket_width)
    current_hash = xxhash64(entity, bucket_start)
    previous_hash = xxhash64(entity, bucket_start - bucket_width)
    request_buckets = filter_not_null(requests, "_entity", "_time").select(
        explode(array(current_hash, previous_hash)).alias("_wanted")
    )
    return history.join(
        broadcast(request_buckets), current_hash == col("_wanted"), "left_semi"
    )
