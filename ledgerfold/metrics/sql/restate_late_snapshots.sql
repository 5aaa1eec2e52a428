-- The monthly account snapshots whose window has a transaction that was posted after them.
WITH dates AS $monthly_dates
SELECT account_id, feature_date,
       count(*) FILTER (posted_at::DATE <= feature_date) AS published_count,
       count(*) AS restated_count,
       coalesce(sum(amount) FILTER (posted_at::DATE <= feature_date), 0) AS published_amount,
       coalesce(sum(amount), 0) AS restated_amount
FROM $window_entries
GROUP BY account_id, feature_date
HAVING max(posted_at)::DATE > feature_date
