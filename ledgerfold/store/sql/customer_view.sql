-- The customer metrics on each of the caller's dates, in the declared types.
SELECT client_id, feature_date::TIMESTAMP AS feature_timestamp,
       COLUMNS('_years|_days|_num_|_flag')::BIGINT,
       COLUMNS('_balance_30d')::FLOAT,
       customer_total_txn_count_30d,
       COLUMNS('_amount_30d|flow_30d')::FLOAT,
       customer_loan_count_active,
       COLUMNS('_amount_active|_amount_monthly')::FLOAT
FROM $customer_snapshots
