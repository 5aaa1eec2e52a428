-- The account activity served since mid-December against the one that is live on the as-of date.
WITH stamps AS (
    SELECT account_id,
           max(feature_timestamp) FILTER (feature_timestamp <= DATE '2025-12-15') AS served_timestamp,
           max(feature_timestamp) FILTER (DATE '2026-01-01' - feature_timestamp::DATE BETWEEN 0 AND 30)
           AS live_timestamp
    FROM $activity_history
    GROUP BY account_id
)
SELECT account_id,
       CASE WHEN served_timestamp IS NULL THEN 'not_served'
            WHEN live_timestamp IS NULL THEN 'expired'
            WHEN served_timestamp < live_timestamp THEN 'outdated'
            ELSE 'consistent'
       END AS status,
       served_timestamp, live_timestamp
FROM stamps
WHERE coalesce(served_timestamp, live_timestamp) IS NOT NULL
