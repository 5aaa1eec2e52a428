"""Univariate predictive power of features for loan default, using values served before origination."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, date_sub, posexplode, try_divide

from ledgerfold.functions.codes import defaulted, is_owner
from ledgerfold.functions.dates import utc_midnight
from ledgerfold.operators.as_of import AsOfRequests
from ledgerfold.operators.melt import build_label_lookup
from ledgerfold.operators.relational import filter_not_null, skew_join
from ledgerfold.operators.running import running_sum, with_running_aggregates
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank

MAX_AGE_DAYS = 30


def compute_default_signal(
    bank: Bank,
    snapshots: DataFrame,
    features: Sequence[str],
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Compute the loan count, default count and AUC per customer feature, over loans where it is non-null.

    Each loan with a known outcome is joined to its borrower's latest snapshot from 1 to ``max_age_days`` days before
    the start date. The borrower is the account owner with the lowest ID. Loans without a snapshot are excluded.
    """
    borrowers = (
        bank.dispositions.filter(is_owner())
        .groupBy("account_id")
        .agg(F.min("client_id").alias("client_id"))
    )
    loans = bank.loans.select(
        "account_id",
        date_sub("start_date", 1).alias("eve"),
        defaulted().alias("defaulted"),
    )
    loans = materialize(
        skew_join(
            filter_not_null(loans, "eve", "defaulted"),
            borrowers,
            ["account_id"],
            "inner",
        )
    )
    history = snapshots.select(
        "client_id", utc_midnight("feature_date").alias("stamp"), *features
    )
    loan_features = AsOfRequests(loans, "eve").join(
        history, "client_id", "stamp", timedelta(max_age_days - 1), daily=True
    )
    auc_df = compute_feature_auc(
        filter_not_null(loan_features.rows(), "stamp"), features, "defaulted"
    )
    return auc_df.toDF("feature", "loan_count", "default_count", "auc")


def compute_feature_auc(
    df: DataFrame, features: Sequence[str], label: str, decimals: int = 2
) -> DataFrame:
    """Compute the row count, positive count and exact ROC AUC per feature, over rows where it is non-null.

    AUC is the fraction of positive-negative pairs in which the positive has the higher rounded value, with ties
    counting half. It is null if there are no pairs. Computing it from counts per value avoids a cross join.
    """
    long_df = df.select(
        label,
        posexplode(array(*features).cast("array<double>")).alias("number", "value"),
    )
    counts = materialize(
        filter_not_null(long_df, "value")
        .groupBy("number", F.round(col("value") * 10**decimals).alias("value"))
        .agg(
            count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
        )
    )
    positives = col("positives")
    negatives = col("negatives")
    cumulative_counts = with_running_aggregates(
        counts, ["number"], ["value"], {"not_above": running_sum("negatives")}
    )
    mann_whitney_u = F.sum(positives * (col("not_above") - negatives / 2))
    auc_df = cumulative_counts.groupBy("number").agg(
        F.sum(positives + negatives).alias("rows"),
        F.sum(positives).alias("positives"),
        try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
    summary = build_label_lookup(df.sparkSession, feature=list(features)).join(
        auc_df, "number", "left"
    )
    return summary.select("feature", "rows", "positives", "auc").fillna(
        0, ["rows", "positives"]
    )
