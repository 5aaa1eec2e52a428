-- The account metrics on every day of a month, from each account's opening on.
WITH dates AS (
    SELECT day::DATE AS feature_date, day::DATE AS horizon
    FROM generate_series(DATE '2025-12-01', DATE '2026-01-01', INTERVAL 1 DAY) days(day)
)
SELECT * FROM $account_snapshots
