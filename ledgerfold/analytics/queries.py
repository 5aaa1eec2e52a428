"""Predefined queries for the additional account, client and loan features."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.analytics import balances, clients, credit, origination, payments, reach
from ledgerfold.plans.calendar import AS_OF, HISTORY_START, REPORT_YEAR
from ledgerfold.scratch import scratch_path
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.stored import StoredTable, by_month


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last transaction and closing balance for every day with transactions."""
    return balances.compute_closing_balances(Bank.in_folder(spark, data_dir))


def calendar_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's average daily balance over all 31 calendar days of the window."""
    return balances.compute_forward_filled_balances(
        Bank.in_folder(spark, data_dir), AS_OF
    )


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per account with turnover and opening and closing balances."""
    return balances.build_monthly_statements(Bank.in_folder(spark, data_dir))


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which an account's daily closing balance was negative."""
    return balances.find_overdraft_periods(Bank.in_folder(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts inactive for more than 90 days, with their balance, active loans and standing orders."""
    return balances.find_dormant_accounts(Bank.in_folder(spark, data_dir), AS_OF)


def client_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's birth date and age, handling birth numbers with a month offset."""
    return clients.derive_birth_dates(Bank.in_folder(spark, data_dir), AS_OF)


def client_district_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's home district statistics as typed columns."""
    return clients.build_district_features(Bank.in_folder(spark, data_dir))


def multi_window_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's cash flow over the last 7, 30, 90 and 365 days."""
    return clients.compute_cashflow_windows(Bank.in_folder(spark, data_dir), AS_OF)


def client_spending_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's 30-day debit totals by purpose."""
    return clients.compute_spending_mix(Bank.in_folder(spark, data_dir), AS_OF)


def district_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by 30-day inflow within each district."""
    return clients.compute_peer_ranks(Bank.in_folder(spark, data_dir), AS_OF)


def salary_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary regularity metrics per account."""
    return payments.compute_salary_patterns(Bank.in_folder(spark, data_dir), AS_OF)


def missed_standing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months of the report year in which a standing order was not executed."""
    return payments.find_missed_orders(Bank.in_folder(spark, data_dir), REPORT_YEAR)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits that recur in at least three months of the report year, with or without a standing order."""
    return payments.find_recurring_debits(Bank.in_folder(spark, data_dir), REPORT_YEAR)


def unusual_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits that are high outliers against the account's baseline for the preceding 90 days."""
    return payments.find_outlier_debits(Bank.in_folder(spark, data_dir))


def loan_origination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's outcome and point-in-time account features as of just before origination."""
    return origination.build_origination_features(Bank.in_folder(spark, data_dir))


def debt_service_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's ratio of monthly instalments and standing orders to monthly income."""
    return credit.compute_debt_service(Bank.in_folder(spark, data_dir), AS_OF)


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare instalments due with instalments paid for each loan in the report year."""
    return credit.compute_arrears(Bank.in_folder(spark, data_dir), REPORT_YEAR)


def loan_portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan volume, active exposure and default rate by region and start year, with subtotals."""
    return credit.build_portfolio_rollup(Bank.in_folder(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active clients over a trailing 30-day window for every day of the history."""
    return reach.active_clients(Bank.in_folder(spark, data_dir), HISTORY_START, AS_OF)


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of each account's external partners and use them to estimate the distinct count."""
    table = StoredTable(
        spark, scratch_path(spark, "partner-sketches"), by_month("month")
    )
    reach.merge_partner_sketches(table, Bank.in_folder(spark, data_dir).ledger())
    return reach.estimate_partner_counts(table.read())


def approx_heavy_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external partners that appear in at least 0.5% of transactions with a partner."""
    return reach.find_frequent_partners(Bank.in_folder(spark, data_dir))
