-- The debits of transfers between two different known accounts, each once.
SELECT DISTINCT trans_id, account_id AS src, partner_id AS dst, amount
FROM bank_trans
WHERE type = 'DEBIT' AND account_id <> partner_id
  AND account_id IN (SELECT account_id FROM bank_account) AND partner_id IN (SELECT account_id FROM bank_account)
