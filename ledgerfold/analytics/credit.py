"""Credit risk features: debt service ratios, loan arrears and portfolio rollups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ledgerfold.days import month_start, year_range
from ledgerfold.functions.codes import (
    defaulted,
    has_purpose,
    is_active_loan,
    is_credit,
    is_debit,
    is_owner,
)
from ledgerfold.functions.dates import month_index
from ledgerfold.functions.totals import round_to_cents, total, totals
from ledgerfold.operators.ranges import aggregate_after_day
from ledgerfold.operators.relational import filter_not_null, skew_join, union_all
from ledgerfold.sources.bank import Bank, deduplicate_transactions

INCOME_PURPOSES = ("SALARY", "PENSION")
# Aggregation level names for the region and year cube, indexed by grouping id.
PORTFOLIO_LEVELS = ["region_year", "region", "year", "all"]


def compute_debt_service(bank: Bank, as_of: date, income_months: int = 3) -> DataFrame:
    """Compute each owner's ratio of monthly instalments and standing orders to mean income over the last full months.

    Joint accounts are attributed in full to each owner. The ratio is null if there is no income.
    """
    income_period = (
        month_start(as_of, -income_months),
        month_start(as_of) - timedelta(1),
    )
    income_txns = bank.ledger(income_period).filter(
        is_credit() & has_purpose(*INCOME_PURPOSES)
    )
    amounts = union_all(
        deduplicate_transactions(
            income_txns, "account_id", col("amount").alias("income")
        ),
        bank.loans.filter(is_active_loan()).select(
            "account_id", col("payments").alias("loan_payments")
        ),
        bank.orders.select(
            "order_id", "account_id", col("amount").alias("standing_orders")
        ).distinct(),
    )
    sum_exprs = totals("income", "loan_payments", "standing_orders")
    account_owners = (
        bank.dispositions.filter(is_owner())
        .select("client_id", "account_id")
        .distinct()
    )
    per_owner = (
        skew_join(
            account_owners,
            amounts.groupBy("account_id").agg(*sum_exprs),
            ["account_id"],
        )
        .groupBy("client_id")
        .agg(*sum_exprs)
    )

    monthly_income = col("income") / income_months
    debt_service = col("loan_payments") + col("standing_orders")
    return per_owner.select(
        "client_id",
        monthly_income.alias("monthly_income"),
        "loan_payments",
        "standing_orders",
        when(round_to_cents(col("income")) > 0, debt_service / monthly_income).alias(
            "debt_service_ratio"
        ),
    )


def compute_arrears(bank: Bank, year: int) -> DataFrame:
    """Compare each loan's instalments due in ``year`` with loan debits of the same amount after its start date."""
    join_keys = ["account_id", "payments"]
    loans = filter_not_null(bank.loans, "account_id", "start_date").filter(
        (col("duration") > 0) & (col("payments") > 0)
    )
    debits = bank.ledger(year_range(year)).filter(is_debit() & has_purpose("LOAN"))
    instalments = deduplicate_transactions(
        debits,
        "account_id",
        col("amount").alias("payments"),
        col("trans_date").alias("day"),
    )
    loan_starts = loans.withColumn("day", col("start_date"))
    payment_counts = aggregate_after_day(
        loan_starts,
        instalments.groupBy(*join_keys, "day").count(),
        join_keys,
        "day",
        {"paid": F.sum("count")},
    )

    # Instalment k is due k months after the start month.
    january_instalment = year * 12 - month_index("start_date")
    first_due = greatest(january_instalment, lit(1))
    last_due = floor(least(january_instalment + 11, "duration"))
    due_count = greatest(last_due - first_due + 1, lit(0))
    paid_count = zeroifnull("paid")
    missed_count = greatest(due_count - paid_count, lit(0))
    return skew_join(loan_starts, payment_counts, [*join_keys, "day"]).select(
        "loan_id",
        due_count.alias("due_count"),
        paid_count.alias("paid_count"),
        missed_count.alias("missed_count"),
        (missed_count * col("payments")).alias("arrears_amount"),
    )


def build_portfolio_rollup(bank: Bank) -> DataFrame:
    """Aggregate loan volume, active exposure and default rate by region and start year, with all subtotals.

    Loans are pre-aggregated before each join, first by account and then by district.
    """
    per_account = bank.loans.groupBy(
        "account_id", F.year("start_date").alias("start_year")
    ).agg(
        count("*").alias("loan_count"),
        total("amount").alias("total_amount"),
        total("amount", is_active_loan()).alias("active_amount"),
        count_if(defaulted()).alias("defaults"),
        count(defaulted()).alias("outcomes"),
    )
    volume_exprs = totals("loan_count", "total_amount", "active_amount")
    per_district = (
        per_account.join(
            bank.accounts.select("account_id", "district_id"), "account_id", "left"
        )
        .groupBy("district_id", "start_year")
        .agg(*volume_exprs, *totals("defaults", "outcomes"))
    )
    regions = bank.districts.select(
        col("a1").alias("district_id"), col("a3").alias("region")
    )
    return (
        per_district.join(regions, "district_id", "left")
        .cube("region", "start_year")
        .agg(
            get(lit(PORTFOLIO_LEVELS), grouping_id().cast("int")).alias("level"),
            *volume_exprs,
            try_divide(F.sum("defaults"), F.sum("outcomes")).alias("default_rate"),
        )
        .select(
            "level",
            "region",
            "start_year",
            "loan_count",
            "total_amount",
            "active_amount",
            "default_rate",
        )
    )
