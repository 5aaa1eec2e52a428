-- The account metrics on each of the caller's dates.
WITH flows AS (
    SELECT account_id, feature_date, count(*) AS entries, sum(amount) AS turnover
    FROM $ledger JOIN dates ON feature_date - trans_date BETWEEN 0 AND 30
    GROUP BY account_id, feature_date
), balances AS (
    SELECT account_id, feature_date, avg(balance) AS mean_balance
    FROM $closing_entries JOIN dates ON feature_date - trans_date BETWEEN 0 AND 30
    GROUP BY account_id, feature_date
), standing AS (
    SELECT account_id, sum(amount) AS ordered FROM bank_order GROUP BY account_id
)
SELECT account_id, feature_date,
       (feature_date - opened_date)::INT AS account_tenure_days,
       coalesce(entries, 0) AS account_txn_count_30d,
       coalesce(turnover, 0) AS account_txn_amount_sum_30d,
       coalesce(mean_balance, 0) AS account_avg_balance_30d,
       coalesce(ordered, 0) AS account_standing_order_amount_sum
FROM $accounts JOIN dates ON opened_date IS NULL OR opened_date <= horizon
LEFT JOIN flows USING (account_id, feature_date)
LEFT JOIN balances USING (account_id, feature_date)
LEFT JOIN standing USING (account_id)
