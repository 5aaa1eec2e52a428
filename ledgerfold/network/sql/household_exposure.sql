-- The loans and the 30-day cash flow of each household, with each account once.
WITH held AS (
    SELECT DISTINCT household_id, household_size, account_id
    FROM $client_households LEFT JOIN bank_disp USING (client_id)
), amounts AS (
    SELECT account_id, type, amount FROM $ledger WHERE DATE '2026-01-01' - trans_date BETWEEN 0 AND 30
    UNION ALL BY NAME
    SELECT account_id, amount AS lent FROM bank_loan WHERE status IN ('A', 'C')
)
SELECT household_id, household_size AS client_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(lent), 0) AS active_loan_amount,
       coalesce(sum(amount) FILTER (type = 'CREDIT'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (type = 'DEBIT'), 0) AS debit_amount
FROM held LEFT JOIN amounts USING (account_id)
GROUP BY household_id, household_size
