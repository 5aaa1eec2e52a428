-- Runs of days with the same 30-day transaction count, found from the daily snapshots.
WITH dates AS (
    SELECT day::DATE AS feature_date
    FROM generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 DAY) days(day)
), daily AS (
    SELECT account_id, feature_date, count(trans_id) AS entries FROM $window_entries GROUP BY account_id, feature_date
), runs AS (
    SELECT *, feature_date - (row_number() OVER (PARTITION BY account_id, entries ORDER BY feature_date))::INT AS run
    FROM daily
)
SELECT account_id, min(feature_date) AS valid_from, max(feature_date) AS valid_to, entries AS account_txn_count_30d
FROM runs
GROUP BY account_id, entries, run
