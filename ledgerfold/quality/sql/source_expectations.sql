-- How many rows fail each assumption about the source tables; up to 1% may.
WITH outcomes(rule, holds) AS (
    SELECT 'account_date', opened_date IS NOT NULL FROM $accounts
    UNION ALL SELECT 'loan_date', start_date IS NOT NULL FROM $loans
    UNION ALL SELECT 'trans_date', trans_date IS NOT NULL FROM $transactions
    UNION ALL SELECT 'card_issued', issue_date IS NOT NULL FROM $cards
    UNION ALL SELECT 'disp_type', type IN ('OWNER', 'DISPONENT') FROM bank_disp
    UNION ALL SELECT 'trans_type', type IN ('CREDIT', 'DEBIT') FROM bank_trans
    UNION ALL SELECT 'loan_status', status IN ('A', 'B', 'C', 'D') FROM bank_loan
    UNION ALL SELECT 'trans_amount', amount > 0 FROM bank_trans
    UNION ALL SELECT 'loan_total', abs(amount - duration * payments) <= 0.005 FROM bank_loan
    UNION ALL SELECT 'trans_unique', row_number() OVER (PARTITION BY trans_id) = 1 FROM bank_trans
    UNION ALL
    SELECT 'account_owner', count(DISTINCT client_id) FILTER (type = 'OWNER') = 1
    FROM bank_account LEFT JOIN bank_disp USING (account_id)
    GROUP BY account_id
)
SELECT rule, count(*) AS checked_rows, count(*) FILTER (holds IS NOT TRUE) AS failed_rows,
       failed_rows * 100 <= checked_rows AS passed
FROM outcomes
GROUP BY rule
