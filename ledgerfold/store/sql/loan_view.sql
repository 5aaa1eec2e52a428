-- The loan metrics on each of the caller's dates, in the declared types.
SELECT loan_id, feature_date::TIMESTAMP AS feature_timestamp,
       COLUMNS('_days')::BIGINT, COLUMNS('_amount|_months|_ratio')::FLOAT
FROM $loan_snapshots
