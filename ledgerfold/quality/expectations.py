"""Data quality and referential integrity checks for the source tables that the metrics depend on."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from ledgerfold.functions.codes import (
    defaulted,
    is_credit,
    is_debit,
    is_disponent,
    is_owner,
)
from ledgerfold.operators.relational import filter_not_null, union_all, anti_join
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.layouts import id_column

ALLOWED_SHARE_SETTING = "allowed_failure_share"
DEFAULT_ALLOWED_SHARE = 0.01
AMOUNT_TOLERANCE = 0.005

# Maps each parent table to the (child table, foreign key column) pairs that reference it.
FOREIGN_KEYS = {
    "account": [
        ("disp", "account_id"),
        ("loan", "account_id"),
        ("order", "account_id"),
        ("trans", "account_id"),
        ("trans", "partner_id"),
    ],
    "client": [("disp", "client_id")],
    "disp": [("card", "disp_id")],
    "district": [("account", "district_id"), ("client", "district_id")],
}


def check_expectations(bank: Bank, settings: Mapping | None = None) -> DataFrame:
    """Return checked and failed row counts per rule, and whether the failure rate is within the threshold.

    The threshold comes from the ``allowed_failure_share`` setting. A null in a checked column counts as a
    failure. All rules are evaluated even if one fails.
    """
    max_failure_rate = Decimal(
        str((settings or {}).get(ALLOWED_SHARE_SETTING, DEFAULT_ALLOWED_SHARE))
    )
    if not 0 <= max_failure_rate <= 1:
        raise ValueError(
            f"{ALLOWED_SHARE_SETTING} must lie between 0 and 1, not {max_failure_rate}"
        )
    by_account = bank.dispositions.filter(is_owner()).groupBy("account_id")
    owners = by_account.agg(
        (F.min("client_id") == F.max("client_id")).alias("has_one_owner")
    )
    total_payments = col("duration") * col("payments")
    results = union_all(
        _count_failures(
            bank.accounts.join(owners, "account_id", "left"),
            account_date=isnotnull("opened_date"),
            account_owner=col("has_one_owner"),
        ),
        _count_failures(bank.cards, card_issued=isnotnull("issued")),
        _count_failures(bank.dispositions, disp_type=is_owner() | is_disponent()),
        _count_failures(
            bank.loans,
            loan_date=isnotnull("start_date"),
            loan_status=defaulted().isNotNull(),
            loan_total=F.abs(col("amount") - total_payments) <= AMOUNT_TOLERANCE,
        ),
        _count_failures(
            bank.transactions,
            trans_date=isnotnull("trans_date"),
            trans_type=is_credit() | is_debit(),
            trans_amount=col("amount") > 0,
        ),
        _count_duplicates(bank.transactions, "trans_id", "trans_unique"),
    )
    return results.withColumn(
        "passed", col("failed_rows") <= col("checked_rows") * lit(max_failure_rate)
    )


def find_orphans(bank: Bank) -> DataFrame:
    """Return foreign key values missing from their parent table, with the number of referencing rows.

    The metric joins would silently drop those rows. Keys are aggregated before the anti join, so hot keys don't
    cause skew.
    """
    orphans = []
    for parent_table, references in FOREIGN_KEYS.items():
        key_counts = union_all(
            *(_count_ids(bank, table, column) for table, column in references)
        )
        parent_df = bank.raw(parent_table).withColumnRenamed(
            id_column(parent_table), "missing_id"
        )
        orphans.append(anti_join(key_counts, parent_df, ["missing_id"]))
    return union_all(*orphans)


def _count_failures(df: DataFrame, **rules: Column) -> DataFrame:
    rule_results = [
        struct(*_rule_result_exprs(rule, passing=count_if(condition)))
        for rule, condition in rules.items()
    ]
    return df.agg(array(rule_results).alias("outcomes")).select(inline("outcomes"))


def _count_duplicates(df: DataFrame, key: str, rule: str) -> DataFrame:
    return df.agg(*_rule_result_exprs(rule, passing=count_distinct(key)))


def _rule_result_exprs(rule: str, passing: Column) -> list[Column]:
    row_count = count("*")
    return [
        lit(rule).alias("rule"),
        row_count.alias("checked_rows"),
        (row_count - passing).alias("failed_rows"),
    ]


def _count_ids(bank: Bank, table: str, column: str) -> DataFrame:
    return (
        filter_not_null(bank.raw(table), column)
        .groupBy(column)
        .count()
        .select(
            lit(f"bank_{table}").alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("bigint").alias("missing_id"),
            col("count").alias("row_count"),
        )
    )
