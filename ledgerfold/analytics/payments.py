"""Account payment patterns: salary regularity, standing orders and outlier debits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    count_distinct,
    datediff,
    explode,
    lag,
    lit,
    make_date,
    median,
    sequence,
    sqrt,
    try_divide,
    try_multiply,
    try_sum,
    unix_date,
    zeroifnull,
)

from ledgerfold.days import year_range
from ledgerfold.functions.codes import has_purpose, is_debit
from ledgerfold.functions.dates import month_index
from ledgerfold.functions.totals import to_cents, total
from ledgerfold.metrics.activity import ACCOUNT_DAY_KEYS
from ledgerfold.operators.relational import (
    filter_not_null,
    skew_join,
    with_columns_no_pushdown,
)
from ledgerfold.sources.bank import FIRST_DAY, Bank, deduplicate_transactions

# Composite key for grouping recurring debits and joining them to standing orders.
_PAYMENT_KEYS = ["account_id", "partner_ref", "amount"]


def compute_salary_patterns(bank: Bank, as_of: date) -> DataFrame:
    """Compute salary regularity per account: pay day count, gaps between pay days, payer count and mean pay."""
    salary_txns = bank.ledger((FIRST_DAY, as_of)).filter(has_purpose("SALARY"))
    salaries = deduplicate_transactions(
        salary_txns, *ACCOUNT_DAY_KEYS, "amount", "partner_ref"
    )
    pay_days = salaries.groupBy(*ACCOUNT_DAY_KEYS).agg(F.sum("amount").alias("pay"))
    previous_pay_date = lag("trans_date").over(
        Window.partitionBy("account_id").orderBy("trans_date")
    )
    salary_stats = (
        pay_days.withColumn("gap", datediff("trans_date", previous_pay_date))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("pay_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            datediff(lit(as_of), F.max("trans_date")).alias("days_since_last"),
            total("pay").alias("pay"),
        )
    )
    payer_counts = salaries.groupBy("account_id").agg(
        count_distinct("partner_ref").alias("payer_count")
    )
    return (
        salary_stats.join(payer_counts, "account_id")
        .withColumn("mean_pay", col("pay") / col("pay_days"))
        .drop("pay")
    )


def find_missed_orders(bank: Bank, year: int) -> DataFrame:
    """Find the months of ``year`` in which a standing order had no matching debit, with consecutive miss counts.

    Payments are expected starting the month after the account was opened.
    """
    accounts = filter_not_null(bank.accounts, "opened_date").select(
        "account_id",
        (month_index("opened_date") - year * 12 + 1).alias("opening_month"),
    )
    orders = (
        filter_not_null(bank.orders, *_PAYMENT_KEYS)
        .select("order_id", *_PAYMENT_KEYS)
        .distinct()
        .join(accounts, "account_id")
    )

    def is_settled(month: Column) -> Column:
        return (month <= col("opening_month")) | (
            bit_get(zeroifnull("month_bits"), month) == 1
        )

    month = col("month")
    last_settled_month = zeroifnull(
        array_max(F.filter(sequence(lit(1), month), is_settled))
    )
    order_payments = skew_join(orders, _aggregate_payments(bank, year), _PAYMENT_KEYS)
    order_months = order_payments.withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    return order_months.filter(~is_settled(month)).select(
        "order_id",
        make_date(lit(year), month, lit(1)).alias("month"),
        "account_id",
        "amount",
        (month - last_settled_month).alias("missed_in_a_row"),
    )


def find_recurring_debits(bank: Bank, year: int, min_months: int = 3) -> DataFrame:
    """Find recurring payments to external partners in ``year`` and flag those that match a standing order.

    Unmatched payments are commitments that the standing order features don't capture.
    """
    payments = _aggregate_payments(bank, year).select(
        *_PAYMENT_KEYS, bit_count("month_bits").alias("paid_months"), "last_paid"
    )
    standing_orders = (
        bank.orders.select(_PAYMENT_KEYS)
        .distinct()
        .withColumn("has_standing_order", lit(True))
    )
    return (
        payments.filter((col("amount") > 0) & (col("paid_months") >= min_months))
        .join(standing_orders, _PAYMENT_KEYS, "left")
        .fillna({"has_standing_order": False})
    )


def _aggregate_payments(bank: Bank, year: int) -> DataFrame:
    """Aggregate a year's debits by payment key into a bitmap of paid months and the last payment date."""
    debits = filter_not_null(bank.ledger(year_range(year)), *_PAYMENT_KEYS).filter(
        is_debit()
    )
    month_bit = call_function("shiftleft", lit(1), F.month("trans_date"))
    return debits.groupBy(_PAYMENT_KEYS).agg(
        bit_or(month_bit).alias("month_bits"), F.max("trans_date").alias("last_paid")
    )


def find_outlier_debits(
    bank: Bank,
    baseline_days: int = 90,
    min_count: int = 10,
    min_stddev: float = 1.0,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Find debits with a high z-score relative to the account's debits over the preceding ``baseline_days``.

    All debits of an account-day share one baseline. Only days whose largest debit is an outlier are joined back to
    their transactions.
    """
    debits = filter_not_null(bank.ledger(), "amount").filter(is_debit())

    def z_score(amount_col: str) -> Column:
        return try_divide(col(amount_col) - col("baseline_mean"), "baseline_stddev")

    baselines = _compute_daily_baselines(
        deduplicate_transactions(debits, *ACCOUNT_DAY_KEYS, "amount"),
        baseline_days,
        min_count,
    )
    outlier_days = baselines.filter(
        (col("baseline_stddev") >= min_stddev) & (z_score("largest") > min_z_score)
    )
    scored = skew_join(debits, outlier_days, ACCOUNT_DAY_KEYS, "inner").withColumn(
        "z_score", z_score("amount")
    )
    metric_cols = (
        "amount",
        "baseline_count",
        "baseline_mean",
        "baseline_stddev",
        "z_score",
    )
    return deduplicate_transactions(
        scored.filter(col("z_score") > min_z_score), *ACCOUNT_DAY_KEYS, *metric_cols
    )


def _compute_daily_baselines(
    debits: DataFrame, baseline_days: int, min_count: int
) -> DataFrame:
    """Compute rolling baselines for account-days with at least ``min_count`` prior debits and a debit above their mean.

    The rolling count, sum and sum of squares are differences of cumulative sums. These use exact cents, since
    doubles would lose the variance to catastrophic cancellation when amounts are large and similar.
    """
    cents = to_cents(col("amount"))
    daily = debits.groupBy(*ACCOUNT_DAY_KEYS).agg(
        F.count("*").alias("count"),
        F.sum(cents).alias("sum"),
        try_sum(try_multiply(cents, cents)).alias("squares"),
        F.max("amount").alias("largest"),
    )
    day_window = Window.partitionBy("account_id").orderBy(unix_date("trans_date"))

    def cumulative_sum(name: str, lag_days: int) -> Column:
        return zeroifnull(
            try_sum(name).over(
                day_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    moments = {
        f"baseline_{name}": cumulative_sum(name, 1)
        - cumulative_sum(name, baseline_days + 1)
        for name in ("count", "sum", "squares")
    }
    count, sum_cents, sum_squares = map(col, moments)
    mean = try_divide(sum_cents.cast("double"), count)
    rolling_stats = daily.withColumns(moments).withColumn("baseline_mean", mean / 100)
    # Squared deviations from the rounded mean are exact, and the residual is too small to cause cancellation error.
    rounded_mean = mean.cast("decimal(28, 0)")
    residual = sum_cents - rounded_mean * count
    squared_deviations = (
        sum_squares - try_multiply(rounded_mean, sum_cents + residual)
    ).cast("double") - residual.cast("double") ** 2 / count
    candidates = rolling_stats.filter(
        (count >= min_count) & (col("largest") > col("baseline_mean"))
    )
    return with_columns_no_pushdown(
        candidates,
        {"baseline_stddev": sqrt(try_divide(squared_deviations, count - 1)) / 100},
    )
