-- The area under the curve of each customer feature, from the mid-ranks of its values among the loans.
WITH borrowers AS (
    SELECT account_id, min(client_id) AS client_id FROM bank_disp WHERE type = 'OWNER' GROUP BY account_id
), served AS (
    SELECT status IN ('B', 'D') AS defaulted,
           s.* EXCLUDE (customer_loan_count_active, customer_total_loan_amount_active)
    FROM $loans JOIN borrowers USING (account_id) JOIN $backfill_customer_metrics s USING (client_id)
    WHERE status IN ('A', 'B', 'C', 'D') AND start_date - feature_date BETWEEN 1 AND 30
    QUALIFY feature_date = max(feature_date) OVER (PARTITION BY loan_id)
), ranked AS (
    SELECT feature, defaulted, value,
           rank() OVER (PARTITION BY feature ORDER BY round(value, 2) NULLS LAST)
           + (count(*) OVER (PARTITION BY feature, round(value, 2)) - 1) / 2 AS mid_rank
    FROM served UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('customer_')))
)
SELECT feature, count(value) AS loan_count, count(value) FILTER (defaulted) AS default_count,
       (sum(mid_rank) FILTER (defaulted AND value IS NOT NULL) - default_count * (default_count + 1) / 2)
       / nullif(default_count * (loan_count - default_count), 0) AS auc
FROM ranked
GROUP BY feature
