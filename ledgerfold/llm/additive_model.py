"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, one per feature and one for each of a few feature pairs. The tables are
learned by cyclic boosting: each in turn is updated with a shallow tree fitted to its own features and scaled by the
learning rate.

That takes about a thousand sequential steps, too many to run a Spark job for each. Instead, the training data is
hashed into partitions of bounded size, which boost the same tables over the same bins in parallel, and the resulting
tables are averaged.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count_if,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from ledgerfold.llm import ragged
from ledgerfold.llm.tasks import Columns, map_groups
from ledgerfold.scratch import temporary_copy

BINS = 256
# In a pairwise interaction table, this many adjacent bins of a feature share a cell.
PAIR_BIN_WIDTH = 8
TREE_DEPTH = 2
LEARNING_RATE = 0.1
LEAF_PENALTY = 2.0
ROWS_PER_PARTITION = 50_000

Term = tuple[int, ...]
# Computes a fixed-size array from features and their labels.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass
class AdditiveModel:
    """A binary classifier with each feature's bin edges in ``cuts`` and each term's log-odds table in ``tables``."""

    cuts: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each row, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.cuts, features.T, strict=True)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row."""
        return _sigmoid(self.log_odds(self.bins(features)))

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        """Return the log odds of each row: the intercept plus its lookup table entries."""
        contributions = (
            table.take(_cell_indices(bins, term)) for term, table in self.tables.items()
        )
        return sum(contributions, np.full(len(bins[0]), self.intercept))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int = 40, pairs: int = 8
) -> AdditiveModel:
    """Boost the main effects, and then the ``pairs`` pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    model = AdditiveModel(
        [_cuts(values) for values in features.T], _intercept(labels.sum(), len(labels))
    )
    return _fit_tables(
        model, lambda statistic: statistic(features, labels), cycles, pairs
    )


def fit_additive_model_distributed(
    df: DataFrame,
    num_features: int,
    rows_per_partition: int = ROWS_PER_PARTITION,
    cycles: int = 40,
    pairs: int = 8,
) -> AdditiveModel:
    """Fit a model like ``fit_additive_model``, on all rows of a DataFrame.

    ``df`` has an ``id``, a ``features`` array of length ``num_features`` and a ``label``. Rows are hashed by id into
    partitions of at most about ``rows_per_partition`` rows. A task holds one partition at a time, and only the model
    is collected to the driver.
    """
    with temporary_copy(df.select("id", "features", "label")) as training_df:
        count, num_positives = training_df.agg(F.count("*"), count_if("label")).first()
        if not count:
            return fit_additive_model(
                np.zeros((0, num_features)), np.zeros(0, bool), cycles, pairs
            )
        num_partitions = -(-count // rows_per_partition)
        partitioned_df = training_df.withColumn(
            "part", pmod(xxhash64("id"), lit(num_partitions))
        ).repartition(num_partitions, "part")
        model = AdditiveModel(
            _compute_global_bin_edges(partitioned_df), _intercept(num_positives, count)
        )
        return _fit_tables(
            model,
            partial(_average_over_partitions, partitioned_df, count),
            cycles,
            pairs,
        )


def _fit_tables(
    model: AdditiveModel,
    evaluate: Callable[[Statistic], np.ndarray],
    cycles: int,
    pairs: int,
) -> AdditiveModel:
    def add_tables(terms: list[Term]) -> None:
        if terms:
            tables = evaluate(partial(_boost, model, terms, cycles))
            model.tables |= zip(
                terms, tables.reshape(len(terms), *_term_shape(terms[0]))
            )

    add_tables([(feature,) for feature in range(len(model.cuts))])
    candidates = list(combinations(range(len(model.cuts)), 2))
    gains = evaluate(partial(_compute_gains, model, candidates))
    add_tables(
        [candidates[index] for index in np.argsort(-gains, kind="stable")[:pairs]]
    )
    return model


def _average_over_partitions(
    partitioned_df: DataFrame, count: int, statistic: Statistic
) -> np.ndarray:
    """Average a statistic over the partitions, weighted by row count.

    Values are summed in sorted order, so that floating-point rounding is deterministic.
    """

    def compute_weighted_statistic(partition: pa.RecordBatch) -> Columns:
        values = statistic(*_to_training_arrays(partition)).ravel() * (
            len(partition) / count
        )
        return {"place": np.arange(len(values)), "value": values}

    total = aggregate(
        sort_array(collect_list("value")), lit(0.0), lambda acc, value: acc + value
    )
    means_df = (
        map_groups(
            partitioned_df,
            "part",
            "place long, value double",
            compute_weighted_statistic,
        )
        .groupBy("place")
        .agg(total.alias("mean"))
    )
    return means_df.toArrow().sort_by("place")["mean"].to_numpy()


def _to_training_arrays(partition: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels in a deterministic order, independent of the input row order."""
    features = partition["features"].flatten().to_numpy().reshape(len(partition), -1)
    labels = partition["label"].to_numpy(zero_copy_only=False)
    order = np.lexsort(
        [labels, *features.T[::-1], partition["id"].to_numpy(zero_copy_only=False)]
    )
    return features[order], labels[order]


def _compute_global_bin_edges(partitioned_df: DataFrame) -> list[np.ndarray]:
    """Merge each feature's bin edges across partitions, using their quantiles if there are too many."""

    def compute_local_edges(partition: pa.RecordBatch) -> Columns:
        edges = [_cuts(values) for values in _to_training_arrays(partition)[0].T]
        return {"feature": np.arange(len(edges)), "cuts": edges}

    def merge_edges(group: pa.RecordBatch) -> Columns:
        edges = group["cuts"].flatten().to_numpy()
        if len(np.unique(edges)) >= BINS:
            edges = np.quantile(edges, np.arange(1, BINS) / BINS, method="lower")
        return {"feature": group["feature"][:1], "cuts": [np.unique(edges)]}

    schema = f"feature long, cuts {dict(partitioned_df.dtypes)['features']}"
    edges_table = map_groups(
        map_groups(partitioned_df, "part", schema, compute_local_edges),
        "feature",
        schema,
        merge_edges,
    ).toArrow()
    edges, offsets = ragged.from_lists(
        edges_table.sort_by("feature")["cuts"].combine_chunks()
    )
    return np.split(edges.to_numpy(), offsets[1:-1])


def _intercept(num_positives: int, count: int) -> float:
    return float(np.log((num_positives + 1) / (count - num_positives + 1)))


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return bin edges near the quantiles, at the midpoints between adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return (distinct[:-1] + distinct[1:]) / 2
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct[:-2], quantiles))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // PAIR_BIN_WIDTH,) * 2


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[feature] // PAIR_BIN_WIDTH for feature in term], _term_shape(term)
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    cycles: int,
    features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Fit lookup tables for additional terms to the model's residuals. All terms must have the same shape."""
    bins = model.bins(features)
    shape = _term_shape(terms[0])
    log_odds = model.log_odds(bins)
    cells = [_cell_indices(bins, term) for term in terms]
    tables = np.zeros((len(terms), *shape))
    for table, term_cells in list(zip(tables, cells)) * cycles:
        step = LEARNING_RATE * _fit_shallow_tree(
            *_build_histograms(term_cells, shape, labels, _sigmoid(log_odds)),
            TREE_DEPTH,
        )
        table += step
        log_odds += step.take(term_cells)
    return tables


def _compute_gains(
    model: AdditiveModel, terms: list[Term], features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each term's gain from fitting a single tree to the model's residuals."""
    bins = model.bins(features)
    predicted = _sigmoid(model.log_odds(bins))
    histograms = (
        _build_histograms(
            _cell_indices(bins, term), _term_shape(term), labels, predicted
        )
        for term in terms
    )
    return np.array(
        [
            (residuals * _fit_shallow_tree(residuals, weights, TREE_DEPTH)).sum()
            for residuals, weights in histograms
        ]
    )


def _build_histograms(
    cells: np.ndarray, shape: tuple, labels: np.ndarray, predicted: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and the negative Hessian of the log likelihood in each cell."""
    derivatives = (labels - predicted, predicted * (1 - predicted))
    return [
        np.bincount(cells, values, np.prod(shape)).reshape(shape)
        for values in derivatives
    ]


def _fit_shallow_tree(
    residuals: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree to a histogram, and return its Newton step as a table of the same shape."""
    residual, weight = residuals.sum(), weights.sum()
    best_gain = residual**2 / (weight + LEAF_PENALTY)
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left_residual, left_weight = (
            np.cumsum(values.sum(axis=other_axes))[:-1]
            for values in (residuals, weights)
        )
        gains = left_residual**2 / (left_weight + LEAF_PENALTY) + (
            residual - left_residual
        ) ** 2 / (weight - left_weight + LEAF_PENALTY)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(residuals.shape, residual / (weight + LEAF_PENALTY))
    axis, split_index = best_split
    children = zip(
        np.split(residuals, [split_index], axis), np.split(weights, [split_index], axis)
    )
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], axis
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
