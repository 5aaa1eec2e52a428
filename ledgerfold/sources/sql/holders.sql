-- Each client with each of their accounts, once.
SELECT DISTINCT client_id, account_id FROM bank_disp
