-- For every day, the number of clients with a transaction in its 30-day window.
SELECT day::DATE AS feature_date, count(DISTINCT client_id) AS active_clients
FROM generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 DAY) days(day)
LEFT JOIN (SELECT DISTINCT client_id, trans_date FROM bank_disp JOIN $ledger USING (account_id))
ON trans_date BETWEEN day::DATE - 30 AND day::DATE
GROUP BY day
