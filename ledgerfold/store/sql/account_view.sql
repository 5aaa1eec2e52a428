-- The account metrics on each of the caller's dates, in the declared types.
SELECT account_id, feature_date::TIMESTAMP AS feature_timestamp,
       COLUMNS('_days|_count_30d')::BIGINT, COLUMNS('_amount_|_balance_')::FLOAT
FROM $account_snapshots
