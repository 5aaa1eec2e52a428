"""Feature history tables: storage, retention and schema evolution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerfold.functions.dates import to_utc_datetime
from ledgerfold.metrics.activity import compute_activity_history
from ledgerfold.operators.relational import get_latest_per_key, union_all
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.stored import StoredTable, by_month
from ledgerfold.store.definitions import ACTIVITY_VIEW
from ledgerfold.store.views import FeatureView


def store_history(view: FeatureView, df: DataFrame, path: str) -> StoredTable:
    """Write a view's key, event time and feature columns, partitioned by event month."""
    view.check(df)
    table = StoredTable(df.sparkSession, path, by_month(view.event_time))
    table.overwrite(df.select(view.key, view.event_time, *view.features))
    return table


def store_activity(
    bank: Bank, path: str, view: FeatureView = ACTIVITY_VIEW
) -> StoredTable:
    """Compute and store the history of the account activity view, or of a subset of its features."""
    return store_history(view, compute_activity_history(bank), path)


def expire_history(
    view: FeatureView, table: StoredTable, cutoff: date, retain: timedelta | None = None
) -> DataFrame:
    """Delete rows that cannot match any request at or after ``cutoff``, and return a per-entity report.

    Keeps all rows after the cutoff, plus each entity's latest row at or before it if still within the TTL.
    Fully expired partitions are dropped and partitions after the cutoff are untouched, so only one TTL
    window of rows is rewritten. If ``retain`` is set, superseded files written by this application are
    also deleted, subject to that retention period.
    """
    if (
        table.partitioning.kind not in ("date", "month")
        or table.partitioning.column != view.event_time
    ):
        raise ValueError(
            f"{table.path} must be stored by the date or month of {view.event_time}"
        )
    original_df = table.read()
    event_ts = view.stamp(original_df)
    cutoff_ts = to_utc_datetime(cutoff)
    ttl_start = to_utc_datetime(cutoff) - view.ttl

    # Partition labels are ISO dates or date prefixes, so they can be compared lexicographically.
    old_partitions = [
        label for label in table.partitions() if label <= cutoff_ts.isoformat()
    ]
    candidate_rows = table.read(
        label
        for label in old_partitions
        if label >= ttl_start.isoformat()[: len(label)]
    )
    valid_at_cutoff = view.stamped_between(
        candidate_rows, lit(ttl_start), lit(cutoff_ts)
    )
    latest_valid = get_latest_per_key(
        valid_at_cutoff, [view.key], [view.event_time, *view.features]
    )
    table.replace(
        old_partitions,
        union_all(latest_valid, candidate_rows.filter(event_ts > cutoff_ts)),
    )

    combined_df = union_all(
        original_df.select(view.key, event_ts.alias("had")),
        table.read().select(view.key, event_ts.alias("kept")),
    )
    report = combined_df.groupBy(view.key).agg(
        count("kept").alias("kept_rows"),
        (count("had") - count("kept")).alias("removed_rows"),
        F.min("kept").alias("oldest_kept"),
    )
    if retain is not None:
        report = materialize(report)
        table.reclaim(retain)
    return report


def add_features(
    view: FeatureView, table: StoredTable, feature_values: DataFrame, **features: str
) -> FeatureView:
    """Add features, passed as ``name=type``, to a view's history table and return the extended view.

    ``feature_values`` holds the new values per key and event time. Only the partitions it covers are rewritten;
    all other files are untouched, and their rows read the new features as null.
    """
    extended_view = view.extended(**features)
    join_keys = [view.key, view.event_time]
    feature_values = materialize(feature_values.select(*join_keys, *features))
    affected_partitions = table.partitions_of(feature_values)
    updated_df = (
        table.read(affected_partitions)
        .drop(*features)
        .join(feature_values, join_keys, "left")
    )
    extended_view.check(updated_df)
    table.replace(affected_partitions, updated_df)
    return extended_view
