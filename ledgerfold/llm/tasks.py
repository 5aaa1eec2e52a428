"""Helpers for running NumPy and Arrow code in Spark tasks on slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.folders import Folder
from ledgerfold.llm import ragged
from ledgerfold.operators.relational import with_columns_no_pushdown
from ledgerfold.scratch import scratch_path

Columns = Mapping[str, object]

# Small enough for a text slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 64

_contexts_with_library: WeakSet = WeakSet()


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` bytes each, without splitting any text."""
    return ragged.slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], target_bytes)
    )


def with_computed_columns(
    df: DataFrame, schema: str, func: Callable[..., Columns], *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``func`` receives ``input_cols`` as Arrow arrays; the first must be a text column. Only these columns are
    serialized from the JVM to Python.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(df, schema)

    def process_batch(*columns):
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_texts(columns[0])
        )
        return pa.concat_arrays(
            [_to_batch(result, arrow_schema).to_struct_array() for result in results]
        )

    result_col = temp_column_name("results")
    computed_df = with_columns_no_pushdown(
        df, {result_col: arrow_udf(process_batch, spark_schema)(*input_cols)}
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    spark_schema, arrow_schema = _prepare_arrow_task(df, schema)
    return df.mapInArrow(
        lambda batches: (_to_batch(result, arrow_schema) for result in func(batches)),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    group_key: str,
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow batch. The caller must ensure that each group fits in memory."""
    spark_schema, arrow_schema = _prepare_arrow_task(df, schema)

    def process_group(group):
        return pa.table(
            _to_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    return df.groupBy(group_key).applyInArrow(process_group, spark_schema)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare_arrow_task(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    _distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    # If the package isn't a directory, it was already submitted as an archive with the application.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir, _, archive_name = scratch_path(spark, package_dir.name).rpartition("/")
    Folder(spark, scratch_dir).create_file(f"{archive_name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir}/{archive_name}.zip")
    _contexts_with_library.add(spark.sparkContext)
