"""Partition sizing based on the number of rows that tasks will hold in memory.

Spark sizes tasks by compressed input bytes. That is a poor estimate of memory use when the data compresses well
or when rows are exploded before aggregation.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.ledgerfold.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_TASKS = 50_000


def repartition_for_row_count(
    df: DataFrame, key: str | Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by a non-skewed key into enough partitions to hold a total of ``row_count`` rows in memory.

    If the rows fit in one task, the partition count is left to adaptive query execution.
    """
    num_partitions = _task_count(df.sparkSession, row_count)
    partition_cols = [key] if isinstance(key, str) else key
    return (
        df.repartition(num_partitions, *partition_cols)
        if num_partitions > 1
        else df.repartition(*partition_cols)
    )


@contextmanager
def sized_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily configure enough scan and shuffle partitions to hold ``row_count`` rows in memory.

    Unlike ``repartition_for_row_count``, this adds no shuffle, so aggregations still reduce hot keys map-side.
    """
    num_partitions, conf_overrides = _task_count(spark, row_count), {}
    if num_partitions > spark.sparkContext.defaultParallelism:
        conf_overrides = {
            "spark.sql.files.minPartitionNum": str(num_partitions),
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows: 1 if they fit in one task, otherwise at least one per core."""
    required_tasks = -(
        -row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(min(required_tasks, MAX_TASKS), spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 1
    )
