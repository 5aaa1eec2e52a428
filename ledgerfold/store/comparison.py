"""Feature view comparisons: online/offline consistency checks and diffs between snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, isnull, struct, when

from ledgerfold.functions.dates import to_utc_datetime
from ledgerfold.store.serving import DateOrDatetime, key_values, get_latest_rows
from ledgerfold.store.views import FEATURE_TIMESTAMP, FeatureView


def compare_with_history(
    view: FeatureView, served: DataFrame, source: DataFrame, as_of: DateOrDatetime
) -> DataFrame:
    """Check for each entity whether a lookup in ``served`` matches point-in-time retrieval at ``as_of``.

    Models train on historical features and score on served ones, so any difference is training-serving skew.
    ``status`` is 'consistent', 'not_served' (only the history has an unexpired row), 'expired' (only the serving
    table has a row), 'outdated' or 'ahead' (the served row is older or newer), or 'different' (same timestamp,
    different values).
    """
    latest = get_latest_rows(view, source, to_utc_datetime(as_of) - view.ttl, as_of)
    row = struct(FEATURE_TIMESTAMP, *view.features)
    df = served.select(view.key, row.alias("served")).join(
        latest.select(view.key, row.alias("live")), view.key, "full"
    )
    served_ts = col("served")[FEATURE_TIMESTAMP]
    latest_ts = col("live")[FEATURE_TIMESTAMP]
    status = (
        when(served_ts.isNull(), "not_served")
        .when(latest_ts.isNull(), "expired")
        .when(served_ts < latest_ts, "outdated")
        .when(served_ts > latest_ts, "ahead")
        .when(col("served") != col("live"), "different")
        .otherwise("consistent")
    )
    return df.select(
        view.key,
        status.alias("status"),
        served_ts.alias("served_timestamp"),
        latest_ts.alias("live_timestamp"),
    )


def get_changed_values(
    view: FeatureView, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the key-value rows needed to update a store from snapshot ``old_df`` to snapshot ``new_df``.

    Most features don't change from day to day, so the delta is much cheaper to load than a full snapshot. It includes
    all features of new entities, and values that changed to null. Features of deleted entities are flagged as
    ``removed``, with a null value and timestamp.
    """
    previous_df = old_df.select(view.key, struct(*view.features).alias("previous"))
    old = col("previous")
    is_removed = isnull(FEATURE_TIMESTAMP)
    changed = [
        when(old.isNull() | is_removed | ~old[name].eqNullSafe(col(name)), name)
        for name in view.features
    ]
    df = new_df.join(previous_df, view.key, "full").withColumns(
        {"changed": array(changed), "removed": is_removed}
    )
    key_values_df = key_values(view, df, "removed", "changed")
    return key_values_df.filter(array_contains("changed", col("feature"))).drop(
        "changed"
    )
