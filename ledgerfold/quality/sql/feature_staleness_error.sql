-- By a monthly snapshot's age, how far its features are from those of the request's own day.
WITH paired AS (
    SELECT request_id, (day(event_timestamp) - 1)::INT AS age_days, amount,
           event_timestamp::DATE - trans_date BETWEEN 0 AND 30 AS is_fresh,
           date_trunc('month', event_timestamp)::DATE - trans_date BETWEEN 0 AND 30 AS is_served
    FROM $requests LEFT JOIN $ledger USING (account_id)
    WHERE account_id IS NOT NULL AND event_timestamp IS NOT NULL
), errors AS (
    SELECT age_days, abs(count(*) FILTER (is_fresh) - count(*) FILTER (is_served)) AS count_error,
           abs(coalesce(round(sum(amount) FILTER (is_fresh), 2), 0)
               - coalesce(round(sum(amount) FILTER (is_served), 2), 0)) AS amount_error
    FROM paired
    GROUP BY request_id, age_days
)
SELECT age_days, count(*) AS request_count, count(*) FILTER (count_error > 0) AS changed_count,
       avg(count_error) AS mean_count_error, avg(amount_error) AS mean_amount_error
FROM errors
GROUP BY age_days
