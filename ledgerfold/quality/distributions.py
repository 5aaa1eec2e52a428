"""Feature distribution statistics: quantiles, drift between two dates, and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    posexplode,
    sequence,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from ledgerfold.operators.melt import melt_numeric_columns, build_label_lookup
from ledgerfold.operators.relational import filter_not_null
from ledgerfold.operators.running import compute_cumulative_counts

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

DRIFT_BINS = 10
NULL_BIN = DRIFT_BINS
# Values at most this far above a bin edge stay in the lower bin, so rounding error isn't reported as drift.
EDGE_TOLERANCE = 1e-6
# Pseudocount added to every bin to avoid log(0) for empty bins.
BIN_SMOOTHING = 0.5


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles per feature. Each is an observed value with relative rank error at most 1/``accuracy``."""
    quantiles = approx_percentile(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_feature = melt_numeric_columns(df, features).groupBy("number")
    quantiles_df = by_feature.agg(
        count("value").alias("values"), quantiles.alias("quantiles")
    )
    return (
        build_label_lookup(df.sparkSession, feature=features)
        .join(quantiles_df, "number", "left")
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .select(
            "feature",
            "percentile",
            zeroifnull("values").alias("value_count"),
            get("quantiles", "position").alias("quantile"),
        )
    )


def compute_population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) and its baseline and current means.

    Bins are the baseline's deciles plus a null bin. PSI is 0 for an unchanged feature; above 0.25 is commonly
    considered a major shift. The baseline is scanned twice, so pass a materialized table.
    """
    baseline_long = melt_numeric_columns(baseline, features)
    current_long = melt_numeric_columns(current, features)
    # Small enough to broadcast: one row per feature.
    edges = broadcast(_compute_exact_bin_edges(baseline_long))
    all_bins = build_label_lookup(baseline.sparkSession, feature=features).withColumn(
        "bin", explode(sequence(lit(0), lit(NULL_BIN)))
    )
    bins = (
        all_bins.join(
            _build_histogram(baseline_long, edges, "baseline"),
            ["number", "bin"],
            "left",
        )
        .join(
            _build_histogram(current_long, edges, "current"), ["number", "bin"], "left"
        )
        .withColumns(
            {
                "was": _smoothed_share("baseline_rows"),
                "now": _smoothed_share("current_rows"),
            }
        )
    )
    baseline_share = col("was")
    current_share = col("now")
    return bins.groupBy("feature").agg(
        F.sum(
            (current_share - baseline_share) * ln(current_share / baseline_share)
        ).alias("psi"),
        try_divide(F.sum("baseline_sum"), F.sum("baseline_values")).alias(
            "baseline_mean"
        ),
        try_divide(F.sum("current_sum"), F.sum("current_values")).alias("current_mean"),
    )


def _build_histogram(long_df: DataFrame, edges: DataFrame, prefix: str) -> DataFrame:
    """Compute the row count, non-null count and sum per feature and bin.

    If a feature has no bin edges, all of its non-null values go to the top decile bin.
    """
    value = col("value")
    edges_below = sum(
        (value - get("edges", k) > EDGE_TOLERANCE).cast("int")
        for k in range(DRIFT_BINS - 1)
    )
    bin_index = when(value.isNull(), NULL_BIN).otherwise(
        coalesce(edges_below, lit(DRIFT_BINS - 1))
    )
    by_bin = long_df.join(edges, "number", "left").groupBy(
        "number", bin_index.alias("bin")
    )
    return by_bin.agg(
        count("*").alias(f"{prefix}_rows"),
        count(value).alias(f"{prefix}_values"),
        F.sum(value).alias(f"{prefix}_sum"),
    )


def _smoothed_share(count_col: str) -> Column:
    smoothed_count = zeroifnull(count_col) + BIN_SMOOTHING
    return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("feature"))


def _compute_exact_bin_edges(long_df: DataFrame) -> DataFrame:
    """Compute exact decile edges per feature: the smallest values whose cumulative share reaches 10%, ..., 90%."""
    cumulative_counts = compute_cumulative_counts(
        filter_not_null(long_df, "value"), ["number"], "value"
    )
    scaled_rank = col("not_above") * DRIFT_BINS
    group_size = col("group_size")
    edges = [
        F.min(when(scaled_rank >= group_size * k, col("value")))
        for k in range(1, DRIFT_BINS)
    ]
    return cumulative_counts.groupBy("number").agg(array(edges).alias("edges"))


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each feature pair, using the rows where both are non-null.

    The correlation is null if either feature is constant across those rows. No self-join is needed: value pairs
    are generated within each row, and only their partially aggregated moments are shuffled.
    """
    names = sorted(features)
    a_indices, b_indices = zip(*combinations(range(len(names)), 2))
    value_pairs = (
        df.select(array(names).cast("array<double>").alias("values"))
        .select("values", posexplode("values").alias("a", "x"))
        .select("a", "x", posexplode("values").alias("b", "y"))
        .filter(col("a") < col("b"))
    )
    both_non_constant = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Spark's corr would raise on a constant feature in ANSI mode.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        filter_not_null(value_pairs, "x", "y")
        .groupBy("a", "b")
        .agg(
            count("*").alias("pair_count"),
            when(
                both_non_constant, greatest(lit(-1.0), least(lit(1.0), pearson))
            ).alias("correlation"),
        )
    )
    labels = build_label_lookup(
        df.sparkSession,
        a=a_indices,
        b=b_indices,
        feature_a=[names[a] for a in a_indices],
        feature_b=[names[b] for b in b_indices],
    )
    return labels.join(correlations, ["a", "b"], "left").select(
        "feature_a",
        "feature_b",
        zeroifnull("pair_count").alias("pair_count"),
        "correlation",
    )
