-- Account activity by date and region. Dates before October know only what had been posted by then.
WITH dates AS $monthly_dates, known AS (
    SELECT account_id, feature_date, balance,
           row_number() OVER (PARTITION BY account_id, feature_date, trans_date ORDER BY trans_id DESC) = 1 AS closes
    FROM $ledger JOIN dates ON feature_date - trans_date BETWEEN 0 AND 30
    WHERE posted_at::DATE <= feature_date OR feature_date >= DATE '2025-10-01'
), activity AS (
    SELECT account_id, feature_date, count(*) AS entries, avg(balance) FILTER (closes) AS mean_balance
    FROM known
    GROUP BY account_id, feature_date
), served AS (
    SELECT account_id, entries AS served_entries FROM activity WHERE feature_date = DATE '2026-01-01'
)
SELECT feature_date, a3 AS region, count(*) AS account_count, coalesce(sum(entries), 0)::BIGINT AS txn_count,
       avg(coalesce(mean_balance, 0)) AS avg_balance, coalesce(sum(served_entries), 0)::BIGINT AS served_txn_count
FROM (SELECT account_id, district_id, unnest((SELECT list(feature_date) FROM dates)) AS feature_date FROM bank_account)
LEFT JOIN activity USING (account_id, feature_date)
LEFT JOIN served USING (account_id)
LEFT JOIN bank_district ON district_id = a1
GROUP BY feature_date, a3
