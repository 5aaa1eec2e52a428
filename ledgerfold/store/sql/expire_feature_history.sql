-- Per account, the activity rows that requests from the cut-off on can still reach, and the others.
WITH history AS (
    SELECT account_id, feature_timestamp AS stamp, DATE '2025-10-01' AS cutoff,
           max(stamp) FILTER (stamp <= cutoff) OVER (PARTITION BY account_id) AS last_before_cutoff
    FROM $activity_history
), judged AS (
    SELECT *, stamp > cutoff OR (stamp = last_before_cutoff AND stamp >= cutoff - 30) AS is_kept FROM history
)
SELECT account_id, count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (NOT is_kept) AS removed_rows,
       min(stamp) FILTER (is_kept) AS oldest_kept
FROM judged
GROUP BY account_id
