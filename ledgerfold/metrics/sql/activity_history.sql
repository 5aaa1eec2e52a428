-- The 30-day account features after each day with a transaction, stamped at the following midnight.
WITH days AS (
    SELECT account_id, trans_date, count(*) AS entries, sum(amount) AS amount,
           arg_max_null(balance, trans_id) AS balance
    FROM $ledger
    GROUP BY account_id, trans_date
)
SELECT d.account_id, (d.trans_date + 1)::TIMESTAMP AS feature_timestamp,
       sum(w.entries)::BIGINT AS account_txn_count_30d,
       coalesce(sum(w.amount), 0)::FLOAT AS account_txn_amount_sum_30d,
       coalesce(avg(w.balance), 0)::FLOAT AS account_avg_balance_30d
FROM days d JOIN days w ON w.account_id = d.account_id AND d.trans_date - w.trans_date BETWEEN 0 AND 30
GROUP BY d.account_id, d.trans_date
