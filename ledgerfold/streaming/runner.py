"""Helpers for reading streams and writing micro-batches to stored tables exactly once.

Every stream takes a ``trigger_interval`` such as '1 minute'. Without one, it processes all available data and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerfold.operators.relational import empty_dataframe
from ledgerfold.sources.stored import StoredTable

Transform = Callable[[DataFrame], DataFrame]

# Limits micro-batch size so that a large backlog is committed incrementally and progress survives a restart.
MAX_BATCH_BYTES = 1024**4


def get_batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the file source option that limits micro-batch size: by file count if given, otherwise by bytes."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema).options(
        **get_batch_limit_options(files_per_batch)
    )
    # A plain path must be a directory, so use a glob pattern, which can also match a single file.
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_stream_writer(
    stream_df: DataFrame, output_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``output_dir`` so that the query resumes on restart."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def for_each_new_batch(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each uncommitted batch to ``write_batch``, which must record its ``batch_id``.

    After a restart, Spark may replay the last batch even if it was already committed to the table.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress().get("batch_id", -1):
            write_batch(batch_df, batch_id)
            table.compact()

    return (
        create_stream_writer(stream_df, table.path, trigger_interval)
        .foreachBatch(write_if_new)
        .start()
    )


def aggregate_batches(
    stream_df: DataFrame,
    table: StoredTable,
    aggregate: Transform,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that aggregates each batch by key and merges the result into a ``MergeAggregation`` table."""
    table.create(aggregate(empty_dataframe(table.spark, stream_df.schema)).schema)
    return for_each_new_batch(
        stream_df,
        table,
        lambda batch_df, batch_id: table.fold_in(
            aggregate(batch_df), batch_id=batch_id
        ),
        trigger_interval,
    )


def append_batches(
    stream_df: DataFrame,
    table: StoredTable,
    transform: Transform,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each batch and appends the result to the table."""
    table.create(transform(empty_dataframe(table.spark, stream_df.schema)).schema)
    return for_each_new_batch(
        stream_df,
        table,
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id=batch_id),
        trigger_interval,
    )
