-- Each entity's latest monthly snapshot within the serving range, as one row per feature.
WITH dates AS $monthly_dates,
cells(view_name, entity_id, feature_date, feature, value) AS (
    SELECT 'customer_metrics', * FROM $customer_snapshots
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (client_id, feature_date))))
    UNION ALL
    SELECT 'account_metrics', * FROM $account_snapshots
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, feature_date))))
    UNION ALL
    SELECT 'loan_metrics', * FROM $loan_snapshots
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (loan_id, feature_date))))
), latest AS (
    SELECT *, regexp_matches(feature, '_years|_days|_num_|_flag|_count_') AS is_whole
    FROM cells
    WHERE feature_date BETWEEN DATE '2025-06-01' AND DATE '2025-12-15'
    QUALIFY feature_date = max(feature_date) OVER (PARTITION BY view_name, entity_id)
)
SELECT view_name, entity_id, feature, feature_date::TIMESTAMP AS feature_timestamp,
       if(is_whole, value, NULL)::BIGINT AS int_value, if(is_whole, NULL, value)::FLOAT AS float_value
FROM latest
