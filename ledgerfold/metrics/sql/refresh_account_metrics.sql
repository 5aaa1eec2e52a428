-- The 30-day account features on four nights, each from the transactions posted by then.
WITH nights AS (
    SELECT account_id, DATE '2026-01-01' + unnest([0, 1, 2, 3]) AS feature_date FROM bank_account
), days AS (
    SELECT n.account_id, feature_date, count(trans_id) AS entries, sum(amount) AS amount,
           arg_max_null(balance, trans_id) AS balance
    FROM nights n LEFT JOIN $ledger t
    ON t.account_id = n.account_id AND feature_date - trans_date BETWEEN 0 AND 30 AND posted_at::DATE <= feature_date
    GROUP BY n.account_id, feature_date, trans_date
)
SELECT account_id, feature_date, sum(entries)::BIGINT AS account_txn_count_30d,
       coalesce(round(sum(amount), 2), 0) AS account_txn_amount_sum_30d,
       coalesce(avg(balance), 0) AS account_avg_balance_30d
FROM days
GROUP BY account_id, feature_date
