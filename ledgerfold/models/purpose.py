"""Purpose classification for unlabelled transactions.

The model is a hierarchy of majority-vote rules. A transaction gets the purpose of the most specific matching
rule: by external partner and kind, then by kind and amount band, then by kind alone. Training is one
aggregation and prediction is a few joins, so the model scales to any number of partners.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    nullifzero,
    posexplode,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerfold.functions.dates import to_utc_datetime
from ledgerfold.models.classifier import ScoringResult
from ledgerfold.operators.relational import filter_not_null, union_all
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import Bank, deduplicate_transactions

log = logging.getLogger(__name__)

# The bank's codes for a transaction's purpose, type and operation.
PURPOSES = [
    "SALARY",
    "PENSION",
    "HOUSEHOLD",
    "INSURANCE",
    "LEASING",
    "LOAN",
    "INTEREST",
    "FEE",
    "SHOPPING",
]
TYPES = ["CREDIT", "DEBIT"]
OPERATIONS = ["TRANSFER", "CARD", "CASH", "ORDER", "BANK"]

# Amounts are bucketed into log-scale bands that are about 40% wide.
BANDS_PER_LOG_UNIT = 3
HIGHEST_BAND = 99
RULES_SCHEMA = "level int, context bigint, purpose int"


def predict_purposes(bank: Bank, test_start: date, model_path: str) -> ScoringResult:
    """Train on labelled transactions posted before ``test_start`` and predict every transaction's purpose."""
    label = nullifzero(_encode_category(col("k_symbol"), PURPOSES)).alias("purpose")
    in_training_period = (col("posted_at") < to_utc_datetime(test_start)).alias(
        "is_early"
    )
    transactions = materialize(
        deduplicate_transactions(
            bank.transactions, *transaction_feature_exprs(), label, in_training_period
        )
    )
    fit_purpose_rules(
        filter_not_null(transactions, "purpose").filter("is_early"), model_path
    )

    split = (
        when(isnull("purpose"), "unlabelled")
        .when(col("is_early"), "train")
        .otherwise("test")
    )
    predictions = apply_purpose_rules(transactions, model_path).select(
        "trans_id",
        split.alias("row_set"),
        _decode_purpose(col("purpose")).alias("label"),
        "predicted",
    )
    is_correct = (col("predicted") == col("label")).cast("int")
    report = (
        predictions.filter(col("row_set") == "test")
        .agg(avg(is_correct).alias("test_accuracy"))
        .first()
        .asDict()
    )
    log.info("Transaction purpose model: %s", report)
    return ScoringResult(predictions, report)


def transaction_feature_exprs() -> list[Column]:
    """Return the features that the rules match on: transaction ``kind``, amount ``band`` and hashed ``partner``."""
    has_partner = isnotnull("partner_ref")
    type_index = _encode_category(upper(trim("type")), TYPES)
    operation_index = _encode_category(upper(trim("operation")), OPERATIONS)
    band = least(log1p(F.abs("amount")) * BANDS_PER_LOG_UNIT, lit(HIGHEST_BAND))
    return [
        (type_index * 100 + operation_index * 10 + has_partner.cast("int")).alias(
            "kind"
        ),
        band.cast("int").alias("band"),
        when(has_partner, xxhash64("partner_ref")).alias("partner"),
    ]


def fit_purpose_rules(training_df: DataFrame, model_path: str) -> None:
    """Save the most frequent ``purpose`` per context key. Requires the ``transaction_feature_exprs`` columns."""
    contexts = training_df.select(
        "purpose", posexplode(array(_context_keys())).alias("level", "context")
    )
    class_counts = array(
        *(count_if(col("purpose") == index) for index in range(1, len(PURPOSES) + 1))
    )
    majority_class = (
        array_position(class_counts, array_max(class_counts))
        .cast("int")
        .alias("purpose")
    )
    filter_not_null(contexts, "context").groupBy("level", "context").agg(
        majority_class
    ).write.parquet(model_path)


def apply_purpose_rules(transactions: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted`` column using the saved rules. Requires the ``transaction_feature_exprs`` columns."""
    rules = transactions.sparkSession.read.schema(RULES_SCHEMA).parquet(model_path)
    prediction_cols = [f"verdict_{level}" for level in range(len(_context_keys()))]

    def join_rules(df: DataFrame, level: int) -> DataFrame:
        level_rules = rules.filter(col("level") == level).select(
            "context", col("purpose").alias(prediction_cols[level])
        )
        # Broadcast all but the partner rules, which grow with the data; kinds and bands yield at most 3,600 keys.
        level_rules = broadcast(level_rules) if level else level_rules
        return df.withColumn("context", _context_keys()[level]).join(
            level_rules, "context", "left"
        )

    # Transactions without a partner skip the only join that may shuffle.
    matched = union_all(
        join_rules(filter_not_null(transactions, "partner"), 0),
        transactions.filter(isnull("partner")),
    )
    matched = reduce(join_rules, range(1, len(prediction_cols)), matched)
    return matched.select(
        *transactions.columns,
        _decode_purpose(coalesce(*prediction_cols, lit(1))).alias("predicted"),
    )


def _context_keys() -> list[Column]:
    """Return the hashed join key for each rule level, from most specific to most general."""
    partner_key = when(isnotnull("partner"), xxhash64("partner", "kind"))
    return [partner_key, xxhash64("kind", "band"), xxhash64("kind")]


def _encode_category(value: Column, codes: Sequence[str]) -> Column:
    """Return the 1-based index of ``value`` in ``codes``, or 0 if it is null or unknown."""
    return zeroifnull(array_position(lit(codes), value)).cast("int")


def _decode_purpose(index: Column) -> Column:
    return get(lit(PURPOSES), index - 1)
