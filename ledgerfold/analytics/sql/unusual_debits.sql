-- The debits more than three standard deviations above their account's of the ninety days before.
WITH debits AS (SELECT * FROM $distinct_ledger WHERE type = 'DEBIT' AND amount IS NOT NULL)
SELECT d.trans_id, d.account_id, d.trans_date, d.amount, count(*) AS baseline_count,
       avg(b.amount) AS baseline_mean, stddev_samp(b.amount) AS baseline_stddev,
       (d.amount - baseline_mean) / baseline_stddev AS z_score
FROM debits d JOIN debits b ON b.account_id = d.account_id AND d.trans_date - b.trans_date BETWEEN 1 AND 90
GROUP BY d.trans_id, d.account_id, d.trans_date, d.amount
HAVING baseline_count >= 10 AND baseline_stddev >= 1 AND z_score > 3
