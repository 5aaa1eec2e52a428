-- Each dated loan with what was known about its account before it began.
WITH loans AS (
    SELECT * FROM $loans WHERE start_date IS NOT NULL
), activity AS (
    SELECT loan_id, count(trans_id) AS txn_count,
           coalesce(sum(t.amount) FILTER (type = 'CREDIT'), 0) AS credit_amount,
           coalesce(sum(t.amount) FILTER (type = 'DEBIT'), 0) AS debit_amount, min(balance) AS min_balance
    FROM loans l LEFT JOIN $distinct_ledger t
    ON t.account_id = l.account_id AND start_date - trans_date BETWEEN 1 AND 90 AND posted_at < start_date
    GROUP BY loan_id
)
SELECT loan_id, start_date, txn_count, credit_amount, debit_amount, min_balance,
       (start_date - opened_date)::INT AS account_tenure_days,
       (SELECT count(*) FROM loans e WHERE e.account_id = l.account_id AND e.start_date < l.start_date)
       AS earlier_loans,
       CASE WHEN status IN ('A', 'B', 'C', 'D') THEN status IN ('B', 'D') END AS defaulted
FROM loans l JOIN activity USING (loan_id) LEFT JOIN $accounts a ON a.account_id = l.account_id
