-- The rows that go with the clients who have had no transaction since October.
WITH listed AS (
    SELECT client_id FROM bank_client
    EXCEPT
    SELECT client_id FROM bank_disp JOIN $ledger USING (account_id) WHERE trans_date >= DATE '2025-10-01'
), closed AS (
    SELECT account_id FROM bank_disp GROUP BY account_id HAVING bool_and((client_id IN (FROM listed)) IS TRUE)
), sources AS (
    SELECT 'bank_client' AS table_name, 'customer_metrics' AS metrics, client_id IN (FROM listed) AS goes
    FROM bank_client
    UNION ALL SELECT 'bank_disp', NULL, client_id IN (FROM listed) FROM bank_disp
    UNION ALL SELECT 'bank_card', NULL, disp_id IN (SELECT disp_id FROM bank_disp NATURAL JOIN listed) FROM bank_card
    UNION ALL SELECT 'bank_account', 'account_metrics', account_id IN (FROM closed) FROM bank_account
    UNION ALL SELECT 'bank_loan', 'loan_metrics', account_id IN (FROM closed) FROM bank_loan
    UNION ALL SELECT 'bank_order', NULL, account_id IN (FROM closed) FROM bank_order
    UNION ALL SELECT 'bank_trans', NULL, account_id IN (FROM closed) FROM bank_trans
)
SELECT table_name, count(*) FILTER (goes) AS removed_rows, count(*) FILTER (goes IS NOT TRUE) AS kept_rows
FROM (SELECT table_name, goes FROM sources UNION ALL SELECT metrics, goes FROM sources WHERE metrics IS NOT NULL)
GROUP BY table_name
