-- Each request's features over the transactions posted by its instant.
WITH known AS (
    SELECT request_id, t.*, posted_at >= event_timestamp - INTERVAL 720 HOURS AS is_recent
    FROM $requests r
    LEFT JOIN (SELECT DISTINCT * FROM $transactions) t ON t.account_id = r.account_id AND posted_at <= event_timestamp
    WHERE r.account_id IS NOT NULL AND event_timestamp IS NOT NULL
), answers AS (
    SELECT request_id, count(*) FILTER (is_recent) AS txn_count,
           coalesce(round(sum(amount) FILTER (is_recent AND type = 'CREDIT'), 2), 0) AS credit_amount,
           coalesce(round(sum(amount) FILTER (is_recent AND type = 'DEBIT'), 2), 0) AS debit_amount,
           arg_max(balance, trans_id) FILTER (balance IS NOT NULL) AS last_balance
    FROM known
    GROUP BY request_id
)
SELECT request_id, answers.* EXCLUDE (request_id) FROM feature_requests LEFT JOIN answers USING (request_id)
