"""Predefined queries that train, save and apply the models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.metrics.build import ACCOUNTS, compute_metric_table
from ledgerfold.metrics.queries import customer_metrics
from ledgerfold.models.anomaly import score_anomalies
from ledgerfold.models.card_propensity import score_card_propensity
from ledgerfold.models.loan_default import score_defaults
from ledgerfold.models.outflow import forecast_outflows
from ledgerfold.models.purpose import predict_purposes
from ledgerfold.models.segments import fit_segments
from ledgerfold.plans.calendar import AS_OF, MONTHLY_SNAPSHOTS
from ledgerfold.scratch import scratch_path
from ledgerfold.sources.bank import Bank

LOAN_HOLDOUT_START = date(2025, 9, 1)
CARDS_LEARNED_ON = date(2025, 3, 1)
CARDS_SCORED_ON = date(2025, 8, 1)
FORECAST_MONTH = date(2025, 12, 1)
PURPOSE_TEST_START = date(2025, 11, 1)


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each loan's probability of default, training only on loans before the holdout period."""
    return score_defaults(
        Bank.in_folder(spark, data_dir),
        LOAN_HOLDOUT_START,
        scratch_path(spark, "model"),
    ).rows


def card_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each client without a card is to get one."""
    bank = Bank.in_folder(spark, data_dir)
    return score_card_propensity(
        bank, CARDS_LEARNED_ON, CARDS_SCORED_ON, scratch_path(spark, "model")
    ).rows


def account_outflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's debits for a month from the preceding months."""
    return forecast_outflows(Bank.in_folder(spark, data_dir), FORECAST_MONTH).rows


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients into six behavioural segments."""
    return fit_segments(customer_metrics(spark, data_dir), scratch_path(spark, "model"))


def transaction_purpose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every transaction's purpose, training only on labelled transactions before the test period."""
    return predict_purposes(
        Bank.in_folder(spark, data_dir),
        PURPOSE_TEST_START,
        scratch_path(spark, "model"),
    ).rows


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account's latest monthly snapshot against the preceding year."""
    return score_anomalies(
        compute_metric_table(
            Bank.in_folder(spark, data_dir), MONTHLY_SNAPSHOTS, ACCOUNTS
        ),
        AS_OF,
    )
