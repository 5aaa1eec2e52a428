-- The last transaction and the closing balance of each account and day.
SELECT account_id, trans_date, trans_id AS closing_trans_id, balance AS closing_balance,
       count(*) OVER day AS txn_count
FROM $distinct_ledger
WINDOW day AS (PARTITION BY account_id, trans_date)
QUALIFY trans_id = max(trans_id) OVER day
