-- Each request with the latest live monthly snapshot of its client, its account and its loan.
WITH dates AS $monthly_dates,
customers AS (
    SELECT request_id, v.* EXCLUDE (client_id, feature_timestamp)
    FROM $requests JOIN $customer_view v USING (client_id)
    WHERE feature_timestamp BETWEEN event_timestamp - INTERVAL 720 HOURS AND event_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feature_timestamp DESC) = 1
), accounts AS (
    SELECT request_id, v.* EXCLUDE (account_id, feature_timestamp)
    FROM $requests JOIN $account_view v USING (account_id)
    WHERE feature_timestamp BETWEEN event_timestamp - INTERVAL 720 HOURS AND event_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feature_timestamp DESC) = 1
), loans AS (
    SELECT request_id, v.* EXCLUDE (loan_id, feature_timestamp)
    FROM $requests JOIN $loan_view v USING (loan_id)
    WHERE feature_timestamp BETWEEN event_timestamp - INTERVAL 720 HOURS AND event_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feature_timestamp DESC) = 1
)
SELECT * FROM $requests
LEFT JOIN customers USING (request_id)
LEFT JOIN accounts USING (request_id)
LEFT JOIN loans USING (request_id)
