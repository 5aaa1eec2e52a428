-- The as-of date, which sees all accounts, cards and loans.
SELECT DATE '2026-01-01' AS feature_date, DATE '9999-12-31' AS horizon
