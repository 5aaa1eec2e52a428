-- Turnover and closing balance per account and booking day.
SELECT account_id, trans_date, count(*) AS txn_count, coalesce(sum(amount), 0) AS amount_sum,
       coalesce(sum(amount) FILTER (type = 'CREDIT'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (type = 'DEBIT'), 0) AS debit_amount,
       arg_max_null(balance, trans_id) AS closing_balance
FROM $ledger
GROUP BY account_id, trans_date
