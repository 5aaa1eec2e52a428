"""Loan default model based on loan terms and account activity before origination."""

import logging
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from ledgerfold.analytics.origination import build_extended_origination_features
from ledgerfold.functions.totals import signed_log
from ledgerfold.models.classifier import (
    ScoringResult,
    add_scores,
    area_under_roc,
    fit_classifier,
)
from ledgerfold.operators.relational import filter_not_null
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank

log = logging.getLogger(__name__)

REG_PARAM = 0.02
# Each feature is divided by its scale before the log transform, so that small values have little influence.
FEATURE_SCALES = {
    "min_balance": 10_000,
    "mean_balance": 10_000,
    "credit_amount": 10_000,
    "debit_amount": 10_000,
    "txn_count": 1,
    "payments": 1_000,
    "duration": 12,
    "account_tenure_days": 365,
}


def score_defaults(bank: Bank, holdout_start: date, model_path: str) -> ScoringResult:
    """Train on loans originated before ``holdout_start`` and score all loans with a known outcome."""
    labelled = filter_not_null(build_extended_origination_features(bank), "defaulted")
    loans = materialize(
        labelled.withColumn("held_out", col("start_date") >= holdout_start)
    )
    features = _feature_exprs()
    fit_classifier(
        loans.filter(~col("held_out")), features, "defaulted", model_path, REG_PARAM
    )
    scored = add_scores(loans, features, model_path).select(
        "loan_id", "held_out", "defaulted", "score"
    )
    report = {"held_out_auc": area_under_roc(scored.filter("held_out"), "defaulted")}
    log.info("Loan default model: %s", report)
    return ScoringResult(scored, report)


def _feature_exprs() -> list[Column]:
    log_features = [
        signed_log(col(name) / scale) for name, scale in FEATURE_SCALES.items()
    ]
    return [
        *log_features,
        col("min_balance") < 0,
        isnull("min_balance"),
        col("overdrawn_share"),
    ]
