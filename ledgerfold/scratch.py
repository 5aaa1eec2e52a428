"""Scratch space shared by all executors, for storing intermediate tables and truncating lineage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each shared folder to this application's subfolder.
_app_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. What is written there lasts until the application ends."""
    return f"{_get_app_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame as Parquet to a new folder, in scratch space by default, and read it back.

    The result has no upstream lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its shuffle files without waiting for garbage collection.

    For a job with several large shuffles, peak disk usage is then the largest shuffle rather than their sum.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def temporary_copy(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield a materialized copy and delete it on exit, so streaming micro-batches don't fill up scratch space."""
    spark = df.sparkSession
    with Folder(spark, _get_app_folder(spark)).temporary_subfolder() as path:
        yield materialize(df, path, partition_by)


def _get_app_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _app_folders:
        _app_folders[shared_folder] = Folder(
            spark, shared_folder
        ).application_subfolder("ledgerfold")
    return _app_folders[shared_folder]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_folder:
        return shared_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
