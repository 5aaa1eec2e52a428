"""A forecast of each account's debits in the coming month."""

import logging
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from ledgerfold.days import month_start
from ledgerfold.functions.codes import is_debit
from ledgerfold.functions.dates import month_index
from ledgerfold.functions.totals import round_to_cents, total
from ledgerfold.models.classifier import ScoringResult, assemble_feature_vector
from ledgerfold.operators.relational import aggregate_by_entity, union_all
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank, deduplicate_transactions

log = logging.getLogger(__name__)

HISTORY_MONTHS = 10
RECENT_MONTHS = 3
# Scaling amounts by this unit starts the solver near the right scale without changing the weights.
MONEY_UNIT = 10_000
# Round weights so that forecasts don't depend on the order in which tasks sum the gradient.
WEIGHT_DECIMALS = 4


def forecast_outflows(
    bank: Bank, month: date, history_months: int = HISTORY_MONTHS
) -> ScoringResult:
    """Forecast each account's debits for ``month`` from earlier months, alongside the previous and actual outflows.

    The model is trained to predict the previous month from up to ``history_months`` months before it. Monthly
    debits are heavy-tailed, so it uses a Huber loss close to the absolute error, which targets a typical month
    rather than the mean.
    """
    accounts = materialize(_compute_monthly_outflows(bank, month, history_months))
    features = _feature_exprs()
    weights = _fit_weights(
        _with_outflow_history(
            accounts.filter(col("age_months") >= 1), history_months, months_back=1
        ),
        features,
    )
    forecast = sum(
        zeroifnull(feature) * weight for feature, weight in zip(features, weights)
    )
    predictions = _with_outflow_history(accounts, history_months, months_back=0).select(
        "account_id",
        get("outflows", 1).alias("previous_outflow"),
        col("outflow").alias("actual_outflow"),
        round_to_cents(greatest(forecast, lit(0.0))).alias("forecast"),
    )
    prediction_cols = ("forecast", "previous_outflow")
    mae_exprs = [
        avg(F.abs(col(name) - col("actual_outflow"))).alias(f"{name}_mae")
        for name in prediction_cols
    ]
    report = predictions.agg(*mae_exprs).first().asDict()
    log.info("Outflow forecast: %s", report)
    return ScoringResult(predictions, report)


def _compute_monthly_outflows(
    bank: Bank, month: date, history_months: int
) -> DataFrame:
    """Compute each account's ``age_months``, standing ``orders`` and ``outflows`` through ``month``, newest first."""

    def months_back(date_col: str) -> Column:
        return month_index(lit(month)) - month_index(date_col)

    max_lag = history_months + 1
    debits = bank.ledger(
        (month_start(month, -max_lag), month_start(month, 1) - timedelta(1))
    ).filter(is_debit())
    facts = union_all(
        bank.orders.select(
            "order_id", "account_id", col("amount").alias("order_amount")
        ).distinct(),
        deduplicate_transactions(
            debits, "account_id", "amount", months_back("trans_date").alias("back")
        ),
    )
    outflows = [
        round_to_cents(total("amount", col("back") == lag))
        for lag in range(max_lag + 1)
    ]
    return aggregate_by_entity(
        bank.accounts,
        facts,
        ["account_id"],
        coalesce(F.max(months_back("opened_date")), lit(max_lag)).alias("age_months"),
        round_to_cents(total("order_amount")).alias("orders"),
        array(outflows).alias("outflows"),
    )


def _with_outflow_history(
    accounts: DataFrame, history_months: int, months_back: int
) -> DataFrame:
    """Add the target month's ``outflow`` and a ``past`` array of earlier outflows since opening, newest first."""
    available_months = greatest(
        least(col("age_months") - months_back, lit(history_months)), lit(0)
    )
    history = F.slice("outflows", lit(months_back + 2), available_months)
    return accounts.withColumns(
        {"outflow": get("outflows", months_back), "past": history}
    )


def _feature_exprs() -> list[Column]:
    history = col("past")
    previous_outflow = get(history, 0)
    return [
        _median(history),
        _median(F.slice(history, 1, RECENT_MONTHS)),
        try_divide(
            aggregate(history, lit(0.0), lambda acc, x: acc + x), F.size(history)
        ),
        array_min(history),
        previous_outflow,
        when(previous_outflow > 0, col("orders")),
    ]


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _fit_weights(training_df: DataFrame, features: list[Column]) -> list[float]:
    """Fit one weight per feature. Without usable training data, fall back to forecasting the median."""
    if training_df.filter((col("outflow") != 0) & (array_max("past") > 0)).isEmpty():
        return [1.0] + [0.0] * (len(features) - 1)
    scaled = training_df.select(
        assemble_feature_vector([feature / MONEY_UNIT for feature in features]),
        (col("outflow") / MONEY_UNIT).alias("label"),
    )
    model = LinearRegression(
        loss="huber", epsilon=1.1, fitIntercept=False, maxIter=60, tol=1e-5
    ).fit(scaled)
    return [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
