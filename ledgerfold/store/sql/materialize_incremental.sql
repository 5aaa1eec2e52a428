-- Each account's latest activity row up to the last run's end, with the end of the run that took it.
SELECT account_id, feature_timestamp, account_txn_count_30d, account_txn_amount_sum_30d,
       CASE WHEN feature_timestamp <= DATE '2025-07-01' THEN DATE '2025-07-01'
            WHEN feature_timestamp <= DATE '2025-10-01' THEN DATE '2025-10-01'
            ELSE DATE '2026-01-01'
       END AS run_end
FROM $activity_history
WHERE feature_timestamp <= DATE '2026-01-01'
QUALIFY feature_timestamp = max(feature_timestamp) OVER (PARTITION BY account_id)
