-- Debits of one amount to one outside partner in at least three months of 2025.
SELECT account_id, partner_ref, amount, count(DISTINCT month(trans_date))::INT AS paid_months,
       max(trans_date) AS last_paid,
       EXISTS (
           SELECT * FROM bank_order o
           WHERE o.account_id = t.account_id AND o.partner_ref = t.partner_ref AND o.amount = t.amount
       ) AS has_standing_order
FROM $ledger t
WHERE type = 'DEBIT' AND year(trans_date) = 2025 AND partner_ref IS NOT NULL AND amount > 0
GROUP BY account_id, partner_ref, amount
HAVING paid_months >= 3
