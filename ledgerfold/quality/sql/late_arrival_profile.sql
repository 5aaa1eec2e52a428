-- Per booking month, how many days after their date transactions were posted.
WITH delays AS (
    SELECT DISTINCT trans_id, date_trunc('month', trans_date)::DATE AS month,
           (posted_at::DATE - trans_date)::INT AS delay
    FROM $transactions
    WHERE trans_date IS NOT NULL
)
SELECT month, count(*) AS txn_count, count(*) FILTER (delay > 0) AS late_count,
       count(*) FILTER (delay > 30) AS beyond_window_count,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_days, max(delay) AS max_delay_days
FROM delays
GROUP BY month
