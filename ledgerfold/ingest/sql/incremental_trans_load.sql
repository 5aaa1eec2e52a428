-- The distinct transactions by booking month, and those without an account or a valid date as rejected.
SELECT if(account_id IS NULL OR trans_date IS NULL, 'rejected', strftime(trans_date, '%Y-%m')) AS period,
       count(*) AS row_count, coalesce(sum(amount), 0) AS amount_sum,
       count(account_id) FILTER (date_trunc('month', posted_at) > trans_date) AS late_count,
       max(trans_id) AS max_trans_id
FROM (SELECT DISTINCT * FROM $transactions)
GROUP BY period
