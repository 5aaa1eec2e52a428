-- Each account's balance on all 31 days of the window, carried over the days without a transaction.
WITH daily AS (
    SELECT account_id, balance
    FROM $ledger JOIN range(31) days(back) ON trans_date <= DATE '2026-01-01' - back::INT
    WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, back ORDER BY trans_date DESC, trans_id DESC) = 1
)
SELECT account_id, count(balance)::INT AS known_days, (count(*) FILTER (balance < 0))::INT AS overdrawn_days,
       avg(balance) AS avg_balance, min(balance) AS min_balance
FROM bank_account LEFT JOIN daily USING (account_id)
GROUP BY account_id
