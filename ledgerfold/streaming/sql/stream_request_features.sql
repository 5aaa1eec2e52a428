-- The answer to each request, or the reason why it got no features.
SELECT request_id,
       CASE WHEN account_id IS NULL OR event_timestamp IS NULL THEN 'no_key'
            WHEN age IS NULL THEN 'no_history'
            WHEN age > 720 * 3600000000 THEN 'expired'
            ELSE 'hit'
       END AS status,
       if(status = 'hit', feature_timestamp, NULL) AS feature_timestamp,
       if(status = 'hit', account_txn_count_30d, NULL) AS account_txn_count_30d
FROM $latest_activity
