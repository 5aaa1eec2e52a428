-- The entries whose balance doesn't follow from the account's entry before them.
WITH chained AS (
    SELECT trans_id, account_id, lag(trans_id) OVER booked AS previous_trans_id, balance,
           round(lag(balance) OVER booked + CASE type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END, 2)
           AS expected_balance
    FROM (SELECT DISTINCT * FROM bank_trans WHERE account_id IS NOT NULL)
    WINDOW booked AS (PARTITION BY account_id ORDER BY trans_id)
)
SELECT *, round(balance - expected_balance, 2) AS gap FROM chained WHERE gap <> 0
