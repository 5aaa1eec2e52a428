"""Tests for the models: holdout accuracy, absence of data leakage, and handling of degenerate input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerfold.days import month_starts
from ledgerfold.metrics.queries import customer_metrics
from ledgerfold.models import queries, segments
from ledgerfold.models.anomaly import score_anomalies
from ledgerfold.models.card_propensity import score_card_propensity
from ledgerfold.models.classifier import add_scores, area_under_roc, fit_classifier
from ledgerfold.models.loan_default import score_defaults
from ledgerfold.models.outflow import forecast_outflows
from ledgerfold.models.purpose import PURPOSES, predict_purposes
from ledgerfold.scratch import scratch_path
from ledgerfold.sources.bank import Bank
from tests.support import (
    assert_rows,
    make_bank,
    make_df,
    replaced,
    collect_sorted_rows,
    get_sample_dir,
    fetch_sql_rows,
)


def pairwise_auc(rows, label_col: str) -> float:
    positives, negatives = (
        np.array([row.score for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def test_loan_default_model_meets_holdout_auc_threshold(spark):
    bank = Bank.in_folder(spark, get_sample_dir("sf0.1"))
    result = score_defaults(
        bank, queries.LOAN_HOLDOUT_START, scratch_path(spark, "model")
    )
    auc = pairwise_auc(result.rows.filter("held_out").collect(), "defaulted")
    assert auc >= 0.7
    assert result.report["held_out_auc"] == pytest.approx(auc)


def test_card_propensity_model_meets_out_of_time_auc_threshold(spark):
    assert (
        pairwise_auc(
            queries.card_propensity_model(spark, get_sample_dir("sf0.1")).collect(),
            "took_card",
        )
        >= 0.58
    )


def test_future_cards_do_not_leak_into_propensity_scores(spark, odd_bank, odd_folder):
    scored_df = queries.card_propensity_model(spark, odd_folder)
    candidates_sql = """SELECT client_id, count(*) FILTER (issue_date <= DATE '2025-08-01' + 150) > 0
        FROM bank_client LEFT JOIN bank_disp USING (client_id) LEFT JOIN $cards USING (disp_id)
        GROUP BY client_id HAVING count(*) FILTER (issue_date <= '2025-08-01') = 0"""
    assert_rows(scored_df.drop("score"), fetch_sql_rows(odd_folder, candidates_sql))
    scores = collect_sorted_rows(scored_df.select("client_id", "score"))
    assert all(0 <= score <= 1 for _, score in scores)
    truncated_bank = replaced(
        odd_bank, card=odd_bank.raw("card").filter(col("issued") < "250802")
    )
    dates = (queries.CARDS_LEARNED_ON, queries.CARDS_SCORED_ON)
    rescored = score_card_propensity(
        truncated_bank, *dates, scratch_path(spark, "model")
    )
    assert_rows(rescored.rows.select("client_id", "score"), scores)
    assert rescored.report == {"auc": None}


@pytest.mark.parametrize(
    ("outcomes", "score"), [([], 0.5), ([False, False], 0.0), ([True], 1.0)]
)
def test_classifier_handles_empty_or_single_class_training_data(spark, outcomes, score):
    model_path = scratch_path(spark, "model")
    features = [col("x")]
    fit_classifier(
        make_df(spark, "x double, y boolean", enumerate(outcomes)),
        features,
        "y",
        model_path,
        penalty=0.1,
    )
    scored_df = add_scores(
        make_df(spark, "x double, y boolean", [(None, True)]), features, model_path
    )
    assert_rows(scored_df, [(None, True, score)])
    assert area_under_roc(scored_df, "y") is None


def test_forecast_beats_previous_month_and_zero_baselines(spark):
    forecast = forecast_outflows(
        Bank.in_folder(spark, get_sample_dir("sf0.01")), queries.FORECAST_MONTH
    )
    _, previous, actual, predicted = np.array(forecast.rows.collect()).T
    mae = np.abs(predicted - actual).mean()
    assert mae < min(np.abs(previous - actual).mean(), np.abs(actual).mean())
    assert forecast.report["forecast_mae"] == pytest.approx(mae)


def test_target_month_does_not_leak_into_forecast(spark, odd_bank, odd_folder):
    forecast_df = queries.account_outflow_forecast(spark, odd_folder)
    outflows_sql = """SELECT account_id, coalesce(sum(amount) FILTER (type = 'DEBIT' AND t.date LIKE '2511%'), 0),
        coalesce(sum(amount) FILTER (type = 'DEBIT' AND t.date LIKE '2512%'), 0)
        FROM bank_account LEFT JOIN $distinct_ledger t USING (account_id) GROUP BY account_id"""
    assert_rows(forecast_df.drop("forecast"), fetch_sql_rows(odd_folder, outflows_sql))
    forecasts = collect_sorted_rows(forecast_df.select("account_id", "forecast"))
    assert all(0 <= value < np.inf for _, value in forecasts)
    truncated_bank = replaced(
        odd_bank, trans=odd_bank.raw("trans").filter(col("date") < "251201")
    )
    assert_rows(
        forecast_outflows(truncated_bank, queries.FORECAST_MONTH).rows.select(
            "account_id", "forecast"
        ),
        forecasts,
    )


def test_forecast_is_zero_for_account_without_history(spark):
    assert_rows(
        forecast_outflows(
            make_bank(spark, account=[{"account_id": 1}]), date(2025, 12, 1)
        ).rows,
        [(1, 0, 0, 0)],
    )


@pytest.mark.parametrize("levels", [[], [0.1, 0.1, 0.1], [1.0, 1.0, 9.0]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, levels):
    schema = ", ".join(
        ["client_id bigint", *(f"{name} double" for name in segments.FEATURES)]
    )
    customers_df = make_df(
        spark,
        schema,
        [(n, *[level] * len(segments.FEATURES)) for n, level in enumerate(levels)],
    )
    segments_df = segments.fit_segments(customers_df, scratch_path(spark, "model"))
    assert_rows(
        segments_df,
        [(n, sorted(set(levels)).index(level), 0) for n, level in enumerate(levels)],
    )


def test_purpose_model_meets_holdout_accuracy_threshold(spark):
    bank = Bank.in_folder(spark, get_sample_dir("sf0.01"))
    result = predict_purposes(
        bank, queries.PURPOSE_TEST_START, scratch_path(spark, "model")
    )
    accuracy = np.mean(
        [
            row.label == row.predicted
            for row in result.rows.filter("row_set = 'test'").collect()
        ]
    )
    assert accuracy >= 0.78
    assert result.report["test_accuracy"] == pytest.approx(accuracy)


def test_holdout_labels_do_not_leak_into_purpose_predictions(
    spark, odd_bank, odd_folder
):
    predictions_df = queries.transaction_purpose_model(spark, odd_folder)
    labels_sql = f"""SELECT DISTINCT trans_id, if(k_symbol IN {PURPOSES}, k_symbol, NULL) AS label,
        if(label IS NULL, 'unlabelled', if(posted_at < '2025-11-01', 'train', 'test')) FROM $transactions"""
    assert_rows(
        predictions_df.select("trans_id", "label", "row_set"),
        fetch_sql_rows(odd_folder, labels_sql),
    )
    predictions = collect_sorted_rows(predictions_df.select("trans_id", "predicted"))
    assert all(predicted in PURPOSES for _, predicted in predictions)

    is_holdout = col("posted_at") >= lit("2025-11-01 00:00:00Z").cast("timestamp")
    relabelled_df = odd_bank.raw("trans").withColumn(
        "k_symbol", when(is_holdout, "FEE").otherwise(col("k_symbol"))
    )
    model_path = scratch_path(spark, "model")
    relabelled_result = predict_purposes(
        replaced(odd_bank, trans=relabelled_df), queries.PURPOSE_TEST_START, model_path
    )
    assert_rows(relabelled_result.rows.select("trans_id", "predicted"), predictions)


def test_anomaly_model_flags_activity_spike_but_not_high_volume_or_new_accounts(spark):
    rng = np.random.default_rng(0)
    months = month_starts(date(2025, 2, 1), date(2026, 1, 1))
    high_volume_id, spike_id, new_id = 0, 1, 2
    rows = []
    for account in range(60):
        for month in months[-1:] if account == new_id else months:
            base_count = (
                300
                if account == high_volume_id
                or (account == spike_id and month == months[-1])
                else 5 + account % 9
            )
            txn_count = int(base_count * rng.uniform(0.8, 1.2))
            rows.append(
                (
                    account,
                    month,
                    900,
                    txn_count,
                    txn_count * 1000.0,
                    20_000 * rng.uniform(0.8, 1.2),
                    0.0,
                )
            )
    schema = """account_id bigint, feature_date date, account_tenure_days int, account_txn_count_30d bigint,
        account_txn_amount_sum_30d double, account_avg_balance_30d double, account_standing_order_amount_sum double"""
    scores = score_anomalies(make_df(spark, schema, rows), months[-1]).collect()
    [anomaly] = [row for row in scores if row.is_unusual]
    assert len(scores) == 60 and anomaly.account_id == spike_id
    assert (
        anomaly.main_signal in ("txn_count", "turnover") and anomaly.main_z_score > 10
    )


def test_every_account_gets_a_finite_anomaly_score(spark, odd_bank, odd_folder):
    scores = [
        row.score for row in queries.account_anomaly_scores(spark, odd_folder).collect()
    ]
    assert len(scores) == odd_bank.accounts.count() and np.isfinite(scores).all()
