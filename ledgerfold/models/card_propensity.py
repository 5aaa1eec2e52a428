"""First-card propensity model, trained on one customer snapshot and applied to a later one."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, when

from ledgerfold.functions.dates import utc_day
from ledgerfold.functions.totals import signed_log
from ledgerfold.metrics.build import CUSTOMERS, compute_metric_table
from ledgerfold.models.classifier import (
    ScoringResult,
    add_scores,
    area_under_roc,
    fit_classifier,
)
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank
from ledgerfold.store.definitions import CUSTOMER_FEATURES

log = logging.getLogger(__name__)

HORIZON_DAYS = 150
REG_PARAM = 0.01
MONEY_UNIT = 10_000
# Card features would leak the label, and loan status has no point-in-time history.
USABLE_FEATURES = {
    name: dtype
    for name, dtype in CUSTOMER_FEATURES.items()
    if "_card" not in name and "_loan_" not in name
}


def score_card_propensity(
    bank: Bank,
    training_date: date,
    scoring_date: date,
    model_path: str,
    horizon_days: int = HORIZON_DAYS,
) -> ScoringResult:
    """Estimate the probability that each client without a card on ``scoring_date`` gets one within the horizon."""
    if training_date + timedelta(horizon_days) > scoring_date:
        raise ValueError(
            f"The outcomes of {training_date} aren't known yet on {scoring_date}"
        )
    candidates = materialize(
        _candidates(bank, [training_date, scoring_date], horizon_days)
    )
    training_df, scoring_df = (
        candidates.filter(col("feature_date") == day)
        for day in (training_date, scoring_date)
    )
    features = _feature_exprs()
    fit_classifier(training_df, features, "took_card", model_path, REG_PARAM)
    scored = add_scores(scoring_df, features, model_path).select(
        "client_id", "took_card", "score"
    )
    report = {"auc": area_under_roc(scored, "took_card")}
    log.info("Card propensity model: %s", report)
    return ScoringResult(scored, report)


def _candidates(bank: Bank, dates: list[date], horizon_days: int) -> DataFrame:
    """Return the features of clients without a card on each date, labelled with ``took_card`` within the horizon."""
    cards = bank.cards.select("disp_id", "issued").join(bank.dispositions, "disp_id")
    first_cards = cards.groupBy("client_id").agg(
        utc_day(F.min("issued")).alias("first_card")
    )
    days_to_card = datediff("first_card", "feature_date")
    return (
        compute_metric_table(bank, dates, CUSTOMERS)
        .select("client_id", "feature_date", *USABLE_FEATURES)
        .join(first_cards, "client_id", "left")
        .filter(days_to_card.isNull() | (days_to_card > 0))
        .withColumn(
            "took_card", days_to_card.isNotNull() & (days_to_card <= horizon_days)
        )
    )


def _feature_exprs() -> list[Column]:
    # A negative age means the client was born before the century pivot, so it identifies the oldest clients.
    age = col("customer_age_years")
    log_features = [
        signed_log(col(name) / (MONEY_UNIT if dtype == "float" else 1))
        for name, dtype in USABLE_FEATURES.items()
        if name != "customer_age_years"
    ]
    return [
        when(age >= 0, age),
        age < 0,
        age.isNull(),
        isnull("customer_tenure_days"),
        *log_features,
    ]
