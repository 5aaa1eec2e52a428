-- The periods in which an account closed its days overdrawn.
WITH days AS (
    SELECT account_id, trans_date, arg_max(balance, trans_id) AS balance
    FROM $ledger
    WHERE balance IS NOT NULL
    GROUP BY account_id, trans_date
), starts AS (
    SELECT account_id, trans_date AS start_date
    FROM days
    QUALIFY balance < 0 AND lag(balance, 1, 0) OVER (PARTITION BY account_id ORDER BY trans_date) >= 0
), spells AS (
    SELECT account_id, start_date, min(trans_date) FILTER (trans_date > start_date AND balance >= 0) AS end_date
    FROM starts JOIN days USING (account_id)
    GROUP BY account_id, start_date
)
SELECT account_id, start_date, end_date, (end_date - start_date)::INT AS length_days, min(balance) AS lowest_balance
FROM spells JOIN days USING (account_id)
WHERE trans_date >= start_date AND (end_date IS NULL OR trans_date < end_date)
GROUP BY account_id, start_date, end_date
