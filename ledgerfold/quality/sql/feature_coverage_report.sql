-- For four times-to-live, how many requests find live features and why the others don't.
WITH judged AS (
    SELECT unnest([1, 7, 30, 90]) AS ttl_days, account_id IS NOT NULL AND event_timestamp IS NOT NULL AS has_key, age
    FROM $latest_activity
)
SELECT ttl_days, count(*) FILTER (NOT has_key) AS no_key_count,
       count(*) FILTER (has_key AND age IS NULL) AS no_history_count,
       count(*) FILTER (age <= ttl_days * 86400000000) AS hit_count,
       count(*) FILTER (age > ttl_days * 86400000000) AS expired_count,
       avg(age / 3600000000) FILTER (age <= ttl_days * 86400000000) AS mean_hit_age_hours
FROM judged
GROUP BY ttl_days
