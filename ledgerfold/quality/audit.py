"""Write-audit-publish validation for customer features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)

from ledgerfold.functions.totals import round_to_cents
from ledgerfold.metrics.build import CUSTOMERS
from ledgerfold.scratch import materialize
from ledgerfold.sources.catalog import Database

QUARANTINE_TABLE = f"{CUSTOMERS}_quarantine"


def audit_and_publish(customers: DataFrame, database: Database) -> DataFrame:
    """Publish valid rows to the customer metrics table, quarantine invalid rows, and return their rule violations.

    Validation results are staged in scratch space, and both tables are overwritten together from that copy.
    Readers therefore never see an unvalidated row, and each client is always in exactly one of the tables.
    """
    audited_df = materialize(customers.withColumn("findings", _rule_violations()))
    is_valid = size("findings") == 0
    valid_df = audited_df.filter(is_valid).drop("findings")
    quarantined_df = audited_df.filter(~is_valid)
    database.overwrite({CUSTOMERS: valid_df, QUARANTINE_TABLE: quarantined_df})
    return database.table(QUARANTINE_TABLE).select("client_id", inline("findings"))


def _rule_violations() -> Column:
    """Build an array column of violated rules and their offending values. Nulls are not violations."""
    age = col("customer_age_years")
    tenure = col("customer_tenure_days")
    card_recency = col("customer_card_recency_days")
    accounts_with_role = col("customer_num_owner_accounts") + col(
        "customer_num_disponent_accounts"
    )
    accounts_without_role = col("customer_num_accounts") - accounts_with_role
    typed_amount = col("customer_credit_txn_amount_30d") + col(
        "customer_debit_txn_amount_30d"
    )
    untyped_amount = round_to_cents(col("customer_total_txn_amount_30d") - typed_amount)
    rules = {
        "negative_age": (age, age < 0),
        "negative_tenure": (tenure, tenure < 0),
        "negative_card_recency": (card_recency, card_recency < 0),
        "unknown_role": (accounts_without_role, accounts_without_role > 0),
        "untyped_amount": (untyped_amount, untyped_amount != 0),
    }
    violations = [
        when(
            is_violated,
            struct(lit(rule).alias("rule"), value.cast("double").alias("value")),
        )
        for rule, (value, is_violated) in rules.items()
    ]
    return array_compact(array(violations))
