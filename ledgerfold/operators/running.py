"""Per-key running aggregates that preserve parallelism under key skew.

A standard window sorts all rows of a key in one task. Here, hot keys are split into blocks of consecutive rows.
Each block is a separate window partition whose results are combined with the aggregate of the preceding blocks.
Sampling only determines the block boundaries: every row is used, and the result is exact for any boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ledgerfold.operators.relational import skew_join, union_all
from ledgerfold.operators.salting import SAMPLES_PER_BLOCK, get_max_block_rows
from ledgerfold.scratch import materialize


class Running(NamedTuple):
    """A running aggregate spec: the input value, the aggregate function, and a function to merge partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> Running:
    """Define a running sum, which is null until the first non-null value."""
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> Running:
    """Define a running maximum. For a struct that starts with the ordering columns, this is the latest value."""
    return Running(value, F.max, greatest)


def running_min(value: Column | str) -> Running:
    """Define a running minimum."""
    return Running(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_specs: Mapping[str, Running],
    *,
    include_current: bool = True,
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, including the current row by default.

    Rows that tie on ``order_cols`` stay in one block, so the last ordering column should be nearly unique. Hot-key
    detection eagerly runs two lightweight passes. Pass ``sample_from`` to run them on a DataFrame that is cheaper to
    read than ``df`` and has roughly the same keys and ordering. Pass its approximate ``row_count`` to skip the first.
    """
    boundaries = _choose_block_boundaries(
        df if sample_from is None else sample_from, keys, order_cols, row_count
    )
    blocked_df = (
        df.withColumn("_block", lit(0))
        if boundaries is None
        else boundaries.number_blocks(df, "left")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
    windowed_df = blocked_df.withColumns(
        {
            name: spec.aggregate(spec.value).over(running_window)
            for name, spec in agg_specs.items()
        }
    )
    if boundaries is None:
        return windowed_df.drop("_block")

    has_value = reduce(
        lambda left, right: left | right,
        (isnotnull(spec.value) for spec in agg_specs.values()),
    )
    # Safe to broadcast: one row per block, so at most about MAX_BLOCKS rows.
    prefix_aggs = broadcast(
        _aggregate_preceding_blocks(
            boundaries.number_blocks(df.filter(has_value), "inner"),
            boundaries,
            agg_specs,
        )
    )
    combined_exprs = {
        name: spec.combine(col(f"_before_{name}"), col(name))
        for name, spec in agg_specs.items()
    }
    return (
        windowed_df.join(prefix_aggs, "_block", "left")
        .withColumns(combined_exprs)
        .drop(*prefix_aggs.columns)
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact cumulative distribution of ``value_col`` per group, for deriving ranks and quantiles.

    Returns one row per group and distinct value, with the number of rows equal to that value (``tied``), the number
    less than or equal to it (``not_above``), and the group's total row count (``group_size``).
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(F.count("*").alias("tied")))
    group_sizes = counts.groupBy(*keys).agg(F.sum("tied").alias("group_size"))
    return skew_join(
        with_running_aggregates(
            counts, keys, [value_col], {"not_above": running_sum("tied")}
        ),
        group_sizes,
        keys,
    )


class _BlockBoundaries(NamedTuple):
    """Block boundaries for hot keys. ``table`` holds each key's sorted boundaries and the index of its first block."""

    table: DataFrame
    most_per_key: int
    key: Column
    position: Column

    def number_blocks(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_block`` by binary search over the key's boundaries.

        Keys that are not hot get null in a left join and are dropped in an inner join.
        """
        joined_df = df.join(broadcast(self.table), self.key == col("_key"), how)
        joined_df = joined_df.withColumns(
            {"_position": self.position, "_passed": lit(0)}
        )
        block_offset = col("_passed")
        for power in reversed(range(self.most_per_key.bit_length())):
            reached_boundary = get("_cuts", block_offset + (2**power - 1)) <= col(
                "_position"
            )
            joined_df = joined_df.withColumn(
                "_passed", block_offset + when(reached_boundary, 2**power).otherwise(0)
            )
        blocked_df = joined_df.withColumn("_block", col("_first_block") + block_offset)
        return blocked_df.drop("_position", "_passed", *self.table.columns)

    def blocks(self) -> DataFrame:
        """Return one row per ``_block``, with the ``_first_block`` of its key."""
        last_block = col("_first_block") + size("_cuts")
        return self.table.select(
            "_first_block",
            explode(sequence("_first_block", last_block)).alias("_block"),
        )


def _choose_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], row_count: int | None
) -> _BlockBoundaries | None:
    """Return boundaries for keys that exceed the maximum block size, or None if there are no such keys.

    The sample size is bounded by the number of blocks, not the data size. Boundaries are collected to the driver
    once, so they are identical across plan branches and task retries.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    max_block_rows = get_max_block_rows(df, row_count)
    if row_count <= max_block_rows:
        return None

    key = struct(*keys)
    position = struct(*order_cols)
    samples_per_block = min(SAMPLES_PER_BLOCK, max_block_rows)
    sorted_samples = sort_array(collect_list(position))
    hot_keys = (
        df.select(*keys, *order_cols)
        .sample(samples_per_block / max_block_rows, seed=0)
        .groupBy(key.alias("_key"))
        .agg(
            F.filter(
                sorted_samples,
                lambda _, index: (index > 0) & (index % samples_per_block == 0),
            ).alias("_cuts")
        )
        .filter(size("_cuts") > 0)
        .toArrow()
    )
    boundary_counts = [len(boundaries) for boundaries in hot_keys["_cuts"]]
    if not boundary_counts:
        return None
    first_blocks = list(
        accumulate((count + 1 for count in boundary_counts[:-1]), initial=0)
    )
    boundaries_df = spark.createDataFrame(
        hot_keys.append_column("_first_block", [first_blocks])
    )
    return _BlockBoundaries(boundaries_df, max(boundary_counts), key, position)


def _aggregate_preceding_blocks(
    hot_df: DataFrame, boundaries: _BlockBoundaries, agg_specs: Mapping[str, Running]
) -> DataFrame:
    """For every block, including those with no values, aggregate the preceding blocks of the same key."""
    values_df = hot_df.select(
        "_block", *(spec.value for spec in agg_specs.values())
    ).toDF("_block", *agg_specs)
    block_aggs = (
        union_all(boundaries.blocks(), values_df)
        .groupBy("_block")
        .agg(
            F.max("_first_block").alias("_first_block"),
            *(spec.aggregate(name).alias(name) for name, spec in agg_specs.items()),
        )
    )
    preceding_window = (
        Window.partitionBy("_first_block")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = [
        spec.aggregate(name).over(preceding_window).alias(f"_before_{name}")
        for name, spec in agg_specs.items()
    ]
    return block_aggs.select("_block", *prefix_exprs)
