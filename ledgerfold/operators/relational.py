"""Unions, joins and per-key selection."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def aggregate_by_entity(
    entities: DataFrame, facts: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate facts to one row per entity, dropping facts that match no entity.

    Replaces a left join and group-by with a single shuffle, and partial aggregation reduces hot keys before it.
    The aggregates also include the entity's own row, so count a fact column rather than ``*``.
    """
    combined_df = union_all(entities.withColumn("_listed", lit(True)), facts)
    return (
        combined_df.groupBy(*keys)
        .agg(F.max("_listed").alias("_listed"), *agg_exprs)
        .filter("_listed")
        .drop("_listed")
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame whose keys may be heavily skewed to a lookup with few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits the skewed
    partitions of ``df``. AQE won't split a join that shares its partitioning with an upstream or downstream
    aggregation, so the partitioning is hidden from the optimizer before and after the join.
    """
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup_df, keys), list(keys), how), keys
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup with one row per key, on an integer key that is often null.

    A shuffle would send all null-key rows to one task, so they are partitioned by a row hash instead.
    """
    shuffle_key = coalesce(
        col(key).cast("bigint"), xxhash64(spark_partition_id(), row_hash(df))
    )
    join_condition = (col("_route") == col("_key")) & isnotnull(key)
    joined_df = df.withColumn("_route", shuffle_key).join(
        lookup_df.withColumnRenamed(key, "_key"), join_condition, "left"
    )
    return joined_df.drop("_route", "_key")


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all non-nested columns. The result is never null."""
    return F.hash(
        *(
            f"`{field.name}`"
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        )
    )


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression that hides their partitioning from the optimizer."""
    return df.withColumns({key: greatest(key, key) for key in keys})


def anti_join(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``exclude_df``, which must have unique keys.

    The optimizer would push a native anti join below an aggregation of ``df``, where hot keys are not yet
    reduced. An outer join is not pushed down.
    """
    joined_df = df.join(
        exclude_df.select(*keys, lit(True).alias("_present")), list(keys), "left"
    )
    return joined_df.filter(isnull("_present")).select(*df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``.

    Spark also applies the rank filter before the shuffle, so each task emits one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(reduce(lambda left, right: left & right, map(isnotnull, columns)))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines a projection's expressions into every filter pushed below it. Generator output
    is not inlined.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
