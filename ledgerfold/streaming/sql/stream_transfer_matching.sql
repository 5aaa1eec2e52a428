-- The debit of each transfer inside the bank, with the lowest credit posted within an hour of it.
SELECT d.trans_id AS debit_trans_id, d.account_id, d.partner_id, d.amount, min(c.trans_id) AS credit_trans_id
FROM bank_trans d
LEFT JOIN (SELECT * FROM bank_trans WHERE type = 'CREDIT') c
ON c.account_id = d.partner_id AND c.partner_id = d.account_id AND c.amount = d.amount
   AND abs(epoch_us(c.posted_at) - epoch_us(d.posted_at)) <= 3600000000
WHERE d.type = 'DEBIT' AND d.account_id IS NOT NULL AND d.partner_id IS NOT NULL AND d.amount IS NOT NULL
GROUP BY d.trans_id, d.account_id, d.partner_id, d.amount
