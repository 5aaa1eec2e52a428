-- The ids that rows point to but that their table lacks.
WITH pointers(table_name, column_name, missing_id, target) AS (
    SELECT 'bank_disp', 'account_id', account_id, 'account' FROM bank_disp
    UNION ALL SELECT 'bank_loan', 'account_id', account_id, 'account' FROM bank_loan
    UNION ALL SELECT 'bank_order', 'account_id', account_id, 'account' FROM bank_order
    UNION ALL SELECT 'bank_trans', 'account_id', account_id, 'account' FROM bank_trans
    UNION ALL SELECT 'bank_trans', 'partner_id', partner_id, 'account' FROM bank_trans
    UNION ALL SELECT 'bank_disp', 'client_id', client_id, 'client' FROM bank_disp
    UNION ALL SELECT 'bank_card', 'disp_id', disp_id, 'disp' FROM bank_card
    UNION ALL SELECT 'bank_account', 'district_id', district_id, 'district' FROM bank_account
    UNION ALL SELECT 'bank_client', 'district_id', district_id, 'district' FROM bank_client
), present(target, missing_id) AS (
    SELECT 'account', account_id FROM bank_account
    UNION ALL SELECT 'client', client_id FROM bank_client
    UNION ALL SELECT 'disp', disp_id FROM bank_disp
    UNION ALL SELECT 'district', a1 FROM bank_district
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM pointers ANTI JOIN present USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY table_name, column_name, missing_id
