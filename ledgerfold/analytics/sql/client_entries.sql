-- Every client, joined to the transactions of their accounts in the 30-day window of the as-of date, if any.
SELECT c.client_id, district_id, t.* EXCLUDE (client_id)
FROM bank_client c
LEFT JOIN (SELECT * FROM $holders JOIN $ledger USING (account_id)) t
ON t.client_id = c.client_id AND DATE '2026-01-01' - trans_date BETWEEN 0 AND 30
