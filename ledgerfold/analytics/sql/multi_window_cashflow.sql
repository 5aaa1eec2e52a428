-- Each client's cash flow over four trailing windows.
SELECT c.client_id, window_days, count(trans_id) AS txn_count, count(DISTINCT trans_date) AS active_days,
       coalesce(sum(amount) FILTER (type = 'CREDIT'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (type = 'DEBIT'), 0) AS debit_amount,
       coalesce(sum(amount) FILTER (k_symbol = 'SALARY'), 0) AS salary_inflow,
       coalesce(avg(amount), 0) AS avg_amount
FROM (SELECT client_id, unnest([7, 30, 90, 365]) AS window_days FROM bank_client) c
LEFT JOIN (SELECT * FROM $holders JOIN $ledger USING (account_id)) t
ON t.client_id = c.client_id AND DATE '2026-01-01' - trans_date BETWEEN 0 AND window_days
GROUP BY c.client_id, window_days
