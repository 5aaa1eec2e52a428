-- Activity per account in 30-day windows of posting time that start every 10 days.
WITH windowed AS (
    SELECT account_id, amount,
           time_bucket(INTERVAL 10 DAYS, posted_at, TIMESTAMP '1970-01-01') - to_days(unnest([0, 10, 20]))
           AS window_start
    FROM $transactions
    WHERE account_id IS NOT NULL
)
SELECT account_id, window_start, window_start + INTERVAL 30 DAYS AS window_end, count(*) AS txn_count,
       coalesce(sum(amount), 0) AS amount_sum, max(amount) AS max_amount
FROM windowed
GROUP BY account_id, window_start
