-- Transactions by their account's statement cycle and their type.
SELECT frequency, type, count(*) AS txn_count, sum(amount) AS amount_sum
FROM bank_trans LEFT JOIN bank_account USING (account_id)
GROUP BY frequency, type
