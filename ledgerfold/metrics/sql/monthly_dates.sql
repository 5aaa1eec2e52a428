-- The monthly snapshot dates. None sees the accounts, cards and loans dated after its horizon.
SELECT day::DATE AS feature_date, day::DATE AS horizon
FROM generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 MONTH) days(day)
