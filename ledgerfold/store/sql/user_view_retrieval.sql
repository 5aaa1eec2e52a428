-- Each request with its account's last entry within 7 days and its last loan within 365.
WITH entries AS (
    SELECT request_id, amount, balance
    FROM $requests JOIN $transactions USING (account_id)
    WHERE posted_at BETWEEN event_timestamp - INTERVAL 7 DAY AND event_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY posted_at DESC, trans_id DESC) = 1
), granted AS (
    SELECT request_id, amount
    FROM $requests JOIN $loans l USING (account_id)
    WHERE start_date::TIMESTAMP BETWEEN event_timestamp - INTERVAL 365 DAY AND event_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY start_date DESC, l.loan_id DESC) = 1
)
SELECT request_id, entries.amount::FLOAT AS last_entry__amount, balance::FLOAT AS last_entry__balance,
       granted.amount::FLOAT AS last_loan__amount
FROM feature_requests LEFT JOIN entries USING (request_id) LEFT JOIN granted USING (request_id)
