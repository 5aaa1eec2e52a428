"""Anomaly scores for each account's latest snapshot, relative to its own history and to the population.

For each signal, an account is modelled with its own mean and variance. Both are estimated from its earlier
snapshots and shrunk towards the population estimates, with stronger shrinkage for shorter histories. This
avoids flagging accounts just because they are consistently busy or have no history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ledgerfold.functions.totals import signed_log
from ledgerfold.scratch import materialize

# Weight of the population variance prior, as an equivalent number of account snapshots.
PRIOR_SNAPSHOTS = 4
MIN_VARIANCE = 1e-4


def score_anomalies(
    snapshots: DataFrame, scoring_date: date, threshold: float = 3.0
) -> DataFrame:
    """Score the account metrics on ``scoring_date`` against the earlier snapshots since each account opened.

    ``score`` is the root mean square of the signals' z-scores. ``main_signal`` has the largest absolute z-score, and
    ``main_z_score`` is its signed value. ``is_unusual`` flags scores above the threshold.
    """
    signals = _signal_exprs()
    account_stats = materialize(
        _compute_account_statistics(
            snapshots.withColumns(signals), list(signals), scoring_date
        )
    )
    population_stats = account_stats.agg(
        *(_population_statistics(name).alias(name) for name in signals)
    ).first()
    z_scores = account_stats.filter("is_current").withColumns(
        {name: _z_score(name, population_stats[name]) for name in signals}
    )

    deviations = [
        struct(F.abs(name), lit(name).alias("signal"), col(name).alias("z_score"))
        for name in signals
    ]
    max_deviation = greatest(*deviations)
    score = sqrt(sum(col(name) ** 2 for name in signals) / len(signals))
    return z_scores.select(
        "account_id",
        lit(scoring_date).alias("feature_date"),
        "history_snapshots",
        score.alias("score"),
        max_deviation["signal"].alias("main_signal"),
        max_deviation["z_score"].alias("main_z_score"),
        (score > threshold).alias("is_unusual"),
    )


def _signal_exprs() -> dict[str, Column]:
    """Return the monitored signals, log-scaled so that differences roughly reflect relative changes."""
    turnover = col("account_txn_amount_sum_30d")
    uncovered_orders = greatest(
        col("account_standing_order_amount_sum") - turnover, lit(0)
    )
    return {
        "txn_count": signed_log(col("account_txn_count_30d")),
        "turnover": signed_log(turnover / 1_000),
        "balance": signed_log(col("account_avg_balance_30d") / 10_000),
        "uncovered_orders": signed_log(uncovered_orders / 1_000),
    }


def _compute_account_statistics(
    snapshots: DataFrame, signals: list[str], scoring_date: date
) -> DataFrame:
    """Compute the latest value and the historical mean and sum of squared deviations per account and signal."""
    is_latest = col("feature_date") == scoring_date
    is_history = (col("feature_date") < scoring_date) & (
        zeroifnull("account_tenure_days") >= 0
    )
    agg_exprs = [
        count_if(is_history).alias("history_snapshots"),
        bool_or(is_latest).alias("is_current"),
    ]
    for name in signals:
        historical_value = when(is_history, col(name))
        agg_exprs += [
            F.max(when(is_latest, col(name))).alias(name),
            avg(historical_value).alias(f"{name}_mean"),
            zeroifnull(var_pop(historical_value) * count(historical_value)).alias(
                f"{name}_squares"
            ),
        ]
    return snapshots.groupBy("account_id").agg(*agg_exprs)


def _population_statistics(name: str) -> Column:
    """Return a struct of the mean of account means (``level``) and the between- and within-account variances."""
    within_variance = try_divide(F.sum(f"{name}_squares"), F.sum(_degrees_of_freedom()))
    return struct(
        zeroifnull(avg(f"{name}_mean")).alias("level"),
        greatest(var_pop(f"{name}_mean"), lit(MIN_VARIANCE)).alias("between"),
        greatest(within_variance, lit(MIN_VARIANCE)).alias("within"),
    )


def _z_score(name: str, population_stats: Row) -> Column:
    population_mean, between_variance, within_variance = population_stats
    account_variance = (col(f"{name}_squares") + PRIOR_SNAPSHOTS * within_variance) / (
        _degrees_of_freedom() + PRIOR_SNAPSHOTS
    )
    # Weight of the population mean: 1 with no history, decreasing as the history grows.
    shrinkage = within_variance / (
        within_variance + col("history_snapshots") * between_variance
    )
    expected = shrinkage * population_mean + (1 - shrinkage) * zeroifnull(
        f"{name}_mean"
    )
    return (col(name) - expected) / sqrt(
        account_variance + shrinkage * between_variance
    )


def _degrees_of_freedom() -> Column:
    return greatest(col("history_snapshots") - 1, lit(0))
