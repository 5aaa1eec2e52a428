-- The accounts that their holders haven't used for more than ninety days, and what is still tied to them.
WITH usage AS (
    SELECT account_id, max(trans_date) FILTER (operation IS DISTINCT FROM 'BANK') AS last_used,
           last(balance ORDER BY trans_date, trans_id) FILTER (balance IS NOT NULL) AS last_balance
    FROM $ledger
    WHERE trans_date <= DATE '2026-01-01'
    GROUP BY account_id
)
SELECT account_id, last_used, (DATE '2026-01-01' - coalesce(last_used, opened_date))::INT AS idle_days, last_balance,
       (SELECT count(*) FROM bank_loan l WHERE l.account_id = a.account_id AND status IN ('A', 'C')) AS active_loans,
       EXISTS (SELECT * FROM bank_order o WHERE o.account_id = a.account_id) AS has_standing_orders
FROM $accounts a LEFT JOIN usage USING (account_id)
WHERE idle_days IS NULL OR idle_days > 90
