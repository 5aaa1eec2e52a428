"""Point-in-time lookups against a stored feature history for a stream of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerfold.operators.relational import skew_join, union_all
from ledgerfold.scratch import scratch_path, temporary_copy
from ledgerfold.sources.stored import StoredTable, by_hash, by_month
from ledgerfold.store.retrieval import REQUEST_TIME, get_view_features
from ledgerfold.store.views import FEATURE_TIMESTAMP, FeatureView
from ledgerfold.streaming.runner import for_each_new_batch

# Bounds the read cost of a lookup miss: one bucket holds the first timestamps for about this many history rows.
HISTORY_ROWS_PER_BUCKET = 50_000_000


def answer_requests(
    requests: DataFrame,
    view: FeatureView,
    history: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Log each request with the features valid as of its request time, however late it arrives.

    ``status`` is 'hit' or the reason for a miss: 'no_key', 'no_history' or 'expired'. Each batch reads only the
    time ranges of history that its requests need. The last two statuses are distinguished by each entity's first
    feature timestamp, which is stored once at startup and looked up only for those misses.
    """
    first_timestamps = _store_first_timestamps(view, history)
    response_log = StoredTable(requests.sparkSession, path, by_month(REQUEST_TIME))
    features_df = view.conform(history).select(
        lit("hit").alias("status"), FEATURE_TIMESTAMP, *view.features
    )
    schema = StructType([*requests.schema, *features_df.schema])
    response_log.create(schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        status = when(isnull(view.key) | isnull(REQUEST_TIME), "no_key").when(
            isnotnull(FEATURE_TIMESTAMP), "hit"
        )
        with temporary_copy(
            get_view_features(batch_df, view, history).withColumn("status", status)
        ) as responses:
            misses = _classify_misses(
                responses.filter(isnull("status")), view.key, first_timestamps
            )
            response_log.append(
                union_all(responses.filter(isnotnull("status")), misses).select(
                    schema.names
                ),
                batch_id=batch_id,
            )

    return for_each_new_batch(requests, response_log, process_batch, trigger_interval)


def _store_first_timestamps(view: FeatureView, history: DataFrame) -> StoredTable:
    spark = history.sparkSession
    num_buckets = history.count() // HISTORY_ROWS_PER_BUCKET + 1
    table = StoredTable(
        spark,
        scratch_path(spark, "first-stamps"),
        by_hash(spark, view.key, num_buckets),
    )
    table.overwrite(
        view.conform(history)
        .groupBy(view.key)
        .agg(F.min(FEATURE_TIMESTAMP).alias("first_stamp"))
    )
    return table


def _classify_misses(
    misses: DataFrame, key: str, first_timestamps: StoredTable
) -> DataFrame:
    entity_keys = misses.select(col(key).cast("bigint")).distinct()
    timestamps_df = first_timestamps.read(
        first_timestamps.partitions_of(entity_keys)
    ).join(entity_keys, key, "left_semi")
    status = when(col("first_stamp") <= col(REQUEST_TIME), "expired").otherwise(
        "no_history"
    )
    return skew_join(misses, timestamps_df, [key]).withColumn("status", status)
