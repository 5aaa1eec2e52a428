"""Column profiling for arbitrary tables, scanning each column once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    stack,
    trim,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerfold.functions.totals import total
from ledgerfold.operators.melt import melt_numeric_columns, build_label_lookup
from ledgerfold.operators.relational import union_all
from ledgerfold.operators.sizing import sized_tasks
from ledgerfold.scratch import materialize

# Each unpivoted value is stored in whichever of these columns matches its data type.
_VALUE_COLUMN_TYPES = {"whole": "bigint", "fraction": "double", "text": "string"}
# Approximate number of aggregated cells that use as much memory as one feature row.
_CELLS_PER_ROW = 12


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table column, plus blank count and max length for strings.

    Grouping by value first shrinks low-cardinality columns before the shuffle and spreads high-cardinality
    columns across all tasks. The task count scales with the cell count, and the statistics are computed eagerly.
    """
    column_metadata, long_dfs = [], []
    for table, df in tables.items():
        long_dfs.append(_unpivot_columns(df, first_number=len(column_metadata)))
        column_metadata += [
            (table, name, dtype == "string") for name, dtype in df.dtypes
        ]
    is_null = isnull("whole") & isnull("fraction") & isnull("text")
    statistics = (
        union_all(*long_dfs)
        .groupBy("number", *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            total("count", is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            total("count", trim("text") == "").alias("blank_count"),
            F.max(length("text")).alias("max_length"),
        )
    )
    cell_count = sum(df.count() * len(df.columns) for df in tables.values())
    with sized_tasks(statistics.sparkSession, cell_count // _CELLS_PER_ROW):
        statistics = materialize(statistics)
    table_names, column_names, is_text = zip(*column_metadata)
    labels = build_label_lookup(
        statistics.sparkSession,
        table_name=table_names,
        column_name=column_names,
        is_text=is_text,
    )
    return labels.join(statistics, "number", "left").select(
        "table_name",
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_text"), zeroifnull("blank_count")).alias("blank_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def summarize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, minimum, maximum and sum for each numeric feature."""
    statistics = (
        melt_numeric_columns(df, features)
        .groupBy("number")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
        )
    )
    summary = build_label_lookup(df.sparkSession, feature=features).join(
        statistics, "number", "left"
    )
    return summary.fillna(0, ["row_count", "null_count"]).drop("number")


def _unpivot_columns(df: DataFrame, first_number: int) -> DataFrame:
    typed_nulls = {
        value_col: lit(None).cast(dtype)
        for value_col, dtype in _VALUE_COLUMN_TYPES.items()
    }
    stack_args = []
    for column_index, (name, dtype) in enumerate(df.dtypes, first_number):
        stack_args += [
            lit(column_index),
            *(typed_nulls | _to_value_columns(col(f"`{name}`"), dtype)).values(),
        ]
    return df.select(
        stack(lit(len(df.columns)), *stack_args).alias("number", *_VALUE_COLUMN_TYPES)
    )


def _to_value_columns(value: Column, dtype: str) -> dict[str, Column]:
    if dtype == "timestamp":
        return {"whole": unix_micros(value)}
    if dtype == "date":
        return {"whole": unix_date(value).cast("bigint")}
    if dtype in ("int", "bigint"):
        return {"whole": value.cast("bigint")}
    if dtype in ("float", "double"):
        return {"fraction": value.cast("double")}
    return {"text": value.cast("string")}
