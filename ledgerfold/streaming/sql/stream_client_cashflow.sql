-- The cash flow of each client's accounts per booking month.
SELECT client_id, date_trunc('month', trans_date)::DATE AS month, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (type = 'CREDIT'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (type = 'DEBIT'), 0) AS debit_amount,
       coalesce(sum(amount) FILTER (k_symbol = 'SALARY'), 0) AS salary_inflow,
       round(credit_amount - debit_amount, 2) AS net_cashflow
FROM $holders JOIN $ledger USING (account_id)
GROUP BY client_id, month
