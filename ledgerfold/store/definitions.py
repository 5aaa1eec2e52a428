"""Entity, feature view and feature service definitions for the bank dataset."""

from datetime import timedelta

from ledgerfold.store.views import Entity, FeatureService, FeatureView

CLIENT = Entity("client", "client_id", "A person who holds accounts or cards.")
ACCOUNT = Entity("account", "account_id", "A current account.")
LOAN = Entity("loan", "loan_id", "A loan granted to an account.")

TIME_TO_LIVE = timedelta(days=30)
TAGS = {"domain": "retail banking"}

# Published feature schemas: integer features are 64-bit, and all others are 32-bit floats.
CUSTOMER_FEATURES = {
    "customer_age_years": "bigint",
    "customer_tenure_days": "bigint",
    "customer_num_accounts": "bigint",
    "customer_num_owner_accounts": "bigint",
    "customer_num_disponent_accounts": "bigint",
    "customer_has_card_flag": "bigint",
    "customer_num_cards": "bigint",
    "customer_card_recency_days": "bigint",
    "customer_avg_account_balance_30d": "float",
    "customer_max_account_balance_30d": "float",
    "customer_total_txn_count_30d": "bigint",
    "customer_total_txn_amount_30d": "float",
    "customer_avg_txn_amount_30d": "float",
    "customer_credit_txn_amount_30d": "float",
    "customer_debit_txn_amount_30d": "float",
    "customer_net_cashflow_30d": "float",
    "customer_salary_inflow_30d": "float",
    "customer_loan_count_active": "bigint",
    "customer_total_loan_amount_active": "float",
    "customer_standing_order_amount_monthly": "float",
}
ACCOUNT_FEATURES = {
    "account_tenure_days": "bigint",
    "account_txn_count_30d": "bigint",
    "account_txn_amount_sum_30d": "float",
    "account_avg_balance_30d": "float",
    "account_standing_order_amount_sum": "float",
}
LOAN_FEATURES = {
    "loan_age_days": "bigint",
    "loan_amount": "float",
    "loan_duration_months": "float",
    "loan_monthly_payment_amount": "float",
    "loan_paid_installment_ratio": "float",
}

CUSTOMER_VIEW = FeatureView(
    "customer_metrics",
    CLIENT,
    "customer_metrics",
    CUSTOMER_FEATURES,
    TIME_TO_LIVE,
    tags=TAGS,
)
ACCOUNT_VIEW = FeatureView(
    "account_metrics",
    ACCOUNT,
    "account_metrics",
    ACCOUNT_FEATURES,
    TIME_TO_LIVE,
    tags=TAGS,
)
LOAN_VIEW = FeatureView(
    "loan_metrics", LOAN, "loan_metrics", LOAN_FEATURES, TIME_TO_LIVE, tags=TAGS
)

BANK_SERVICE = FeatureService("bank_features", (CUSTOMER_VIEW, ACCOUNT_VIEW, LOAN_VIEW))

# Rolling 30-day account features, computed after each day with a transaction, so fresher than scheduled snapshots.
ACTIVITY_VIEW = FeatureView(
    "account_activity",
    ACCOUNT,
    "account_activity",
    {name: dtype for name, dtype in ACCOUNT_FEATURES.items() if name.endswith("_30d")},
    TIME_TO_LIVE,
    tags=TAGS,
)
