-- A summary of each feature of the three metric tables.
WITH cells AS (
    SELECT 'customer_metrics' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (client_id, feature_date))::DOUBLE FROM $customer_metrics)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT 'account_metrics', *
    FROM (SELECT COLUMNS(* EXCLUDE (account_id, feature_date))::DOUBLE FROM $account_metrics)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_metrics', *
    FROM (SELECT COLUMNS(* EXCLUDE (loan_id, feature_date))::DOUBLE FROM $loan_metrics)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)
SELECT table_name, feature, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS total
FROM cells
GROUP BY table_name, feature
