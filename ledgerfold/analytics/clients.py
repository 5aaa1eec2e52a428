"""Client features: birth date, home district, multi-window cash flow, spending mix and peer rank."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from ledgerfold.functions.births import age_years, birth_date, has_month_offset
from ledgerfold.functions.codes import has_purpose, is_credit, is_debit
from ledgerfold.functions.day_bits import (
    count_set_days,
    day_range_mask,
    bitmap_column_names,
)
from ledgerfold.functions.fields import parse_field
from ledgerfold.functions.totals import round_to_cents, total, totals
from ledgerfold.metrics.activity import (
    flow_value_exprs,
    flow_agg_exprs,
    get_transactions_in_windows,
)
from ledgerfold.metrics.holders import aggregate_by_client
from ledgerfold.operators.relational import filter_not_null, skew_join
from ledgerfold.operators.running import compute_cumulative_counts
from ledgerfold.operators.salting import HotKeys, salted_join
from ledgerfold.scratch import materialize
from ledgerfold.sources.bank import LAST_DAY, Bank

CASHFLOW_WINDOWS = (7, 30, 90, 365)
SPENDING_PURPOSES = ("HOUSEHOLD", "INSURANCE", "LEASING", "LOAN", "SHOPPING")


def derive_birth_dates(bank: Bank, as_of: date) -> DataFrame:
    """Derive each client's birth date and age, handling birth numbers with a +50 month offset."""
    birth_number = col("birth_number")
    return bank.clients.withColumn(
        "birth_date", birth_date(birth_number, raised_months=True)
    ).select(
        "client_id",
        "birth_date",
        when(isnotnull("birth_date"), has_month_offset(birth_number)).alias(
            "month_raised"
        ),
        age_years("birth_date", lit(as_of)).alias("age_years"),
    )


def build_district_features(bank: Bank) -> DataFrame:
    """Enrich each client with home district statistics. Placeholders such as '?' are treated as null."""
    districts = bank.districts.select(
        col("a1").alias("district_id"),
        col("a2").alias("district_name"),
        col("a3").alias("region"),
        col("a4").alias("inhabitants"),
        col("a11").alias("average_salary"),
        (col("a13") - parse_field(col("a12"), "double")).alias("unemployment_change"),
        try_subtract("a16", parse_field(col("a15"), "bigint")).alias("crime_change"),
        try_divide(col("a16") * 1000.0, "a4").alias("crimes_per_1000"),
    )
    return (
        bank.clients.select("client_id", "district_id")
        .join(districts, "district_id", "left")
        .drop("district_id")
    )


def compute_cashflow_windows(
    bank: Bank, as_of: date, windows: Sequence[int] = CASHFLOW_WINDOWS
) -> DataFrame:
    """Compute each client's cash flow and active day count over several trailing windows in a single scan.

    All windows are aggregated into one wide row per account, with active days stored as a bitmap.
    """
    windows = sorted(set(windows))
    bitmap_cols = bitmap_column_names(windows[-1] + 1)
    age_days = col("age")
    sum_exprs = {
        f"{name}_{days}": total(expr, age_days <= days)
        for name, expr in flow_value_exprs().items()
        for days in windows
    }
    per_account = (
        get_transactions_in_windows(bank, [as_of], windows[-1])
        .withColumn("age", datediff(lit(as_of), "trans_date"))
        .groupBy("account_id")
        .agg(
            *(expr.alias(name) for name, expr in sum_exprs.items()),
            *(
                bit_or(day_range_mask(age_days, word_index)).alias(name)
                for word_index, name in enumerate(bitmap_cols)
            ),
        )
    )
    clients = aggregate_by_client(
        bank,
        per_account,
        *totals(*sum_exprs),
        *(zeroifnull(bit_or(c)).alias(c) for c in bitmap_cols),
    )
    return clients.select(
        "client_id",
        inline(array(*(_window_features(days, bitmap_cols) for days in windows))),
    )


def _window_features(days: int, bitmap_cols: list[str]) -> Column:
    return struct(
        lit(days).alias("window_days"),
        col(f"txn_count_{days}").alias("txn_count"),
        count_set_days(bitmap_cols, days).alias("active_days"),
        *(
            col(f"{name}_{days}").alias(name)
            for name in ("credit_amount", "debit_amount", "salary_inflow")
        ),
        zeroifnull(try_divide(f"amount_sum_{days}", f"amount_count_{days}")).alias(
            "avg_amount"
        ),
    )


def compute_spending_mix(
    bank: Bank, as_of: date, purposes: Sequence[str] = SPENDING_PURPOSES
) -> DataFrame:
    """Pivot each client's 30-day debits into one column per purpose, with the remainder in ``other_amount``."""
    sum_exprs = {
        "debit_amount": total("amount"),
        **{
            f"{purpose.lower()}_amount": total("amount", has_purpose(purpose))
            for purpose in purposes
        },
        "other_amount": total("amount", isnull("k_symbol") | ~has_purpose(*purposes)),
    }
    debits = get_transactions_in_windows(bank, [as_of]).filter(is_debit())
    per_account = debits.groupBy("account_id").agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    return aggregate_by_client(bank, per_account, *totals(*sum_exprs))


def compute_peer_ranks(bank: Bank, as_of: date) -> DataFrame:
    """Compute each client's 30-day inflow, its rank and percentile within the district, and the district median.

    There are only a few, very large districts, so this avoids sorting each one in a single task. All three
    statistics are derived from a cumulative count over each district's distinct amounts.
    """
    per_account = (
        get_transactions_in_windows(bank, [as_of])
        .filter(is_credit())
        .groupBy("account_id")
        .agg(*flow_agg_exprs("amount_sum"))
    )
    clients = aggregate_by_client(
        bank,
        per_account,
        F.max("district_id").alias("district_id"),
        round_to_cents(total("amount_sum")).alias("credit_amount"),
    )
    inflows = materialize(filter_not_null(clients, "district_id"))
    distribution = compute_cumulative_counts(inflows, ["district_id"], "credit_amount")

    peer_count = col("group_size")
    cumulative_count = col("not_above")
    median_rows = distribution.filter(
        (peer_count / 2).between(cumulative_count - col("tied"), cumulative_count)
    )
    medians = median_rows.groupBy("district_id").agg(
        avg("credit_amount").alias("district_median")
    )
    ranked = salted_join(
        inflows, distribution, ["district_id", "credit_amount"], "inner"
    )
    return (
        HotKeys(inflows, ["district_id"])
        .join(ranked, medians)
        .select(
            *inflows.columns,
            (peer_count - cumulative_count + 1).alias("district_rank"),
            (cumulative_count / peer_count).alias("peer_share"),
            "district_median",
        )
    )


def find_inactive_clients(bank: Bank, since: date) -> DataFrame:
    """Return the ``client_id`` of each client with no transactions in any account on or after ``since``."""
    active_accounts = bank.ledger((since, LAST_DAY)).select("account_id").distinct()
    active_clients = (
        skew_join(bank.dispositions, active_accounts, ["account_id"], "inner")
        .select("client_id")
        .distinct()
    )
    return bank.clients.select("client_id").join(
        active_clients, "client_id", "left_anti"
    )
