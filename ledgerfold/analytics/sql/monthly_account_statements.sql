-- Turnover and balances for every month from each account's first entry to its last.
WITH entries AS (
    SELECT *, date_trunc('month', trans_date)::DATE AS booked FROM $distinct_ledger
), months AS (
    SELECT account_id, unnest(generate_series(min(booked), max(booked), INTERVAL 1 MONTH))::DATE AS month
    FROM entries
    GROUP BY account_id
)
SELECT account_id, month, count(*) FILTER (booked = month) AS txn_count,
       coalesce(sum(amount) FILTER (booked = month AND type = 'CREDIT'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (booked = month AND type = 'DEBIT'), 0) AS debit_amount,
       last(balance ORDER BY trans_date, trans_id) FILTER (balance IS NOT NULL AND booked < month) AS opening_balance,
       last(balance ORDER BY trans_date, trans_id) FILTER (balance IS NOT NULL AND booked <= month) AS closing_balance
FROM months JOIN entries USING (account_id)
GROUP BY account_id, month
