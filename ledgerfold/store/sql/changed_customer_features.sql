-- The customer features that differ between the as-of date and the day before. Both have the same clients.
WITH dates AS (
    SELECT unnest([DATE '2025-12-31', DATE '2026-01-01']) AS feature_date, feature_date AS horizon
), cells AS (
    SELECT *, regexp_matches(feature, '_years|_days|_num_|_flag|_count_') AS is_whole,
           lag(value) OVER (PARTITION BY client_id, feature ORDER BY feature_timestamp) AS previous
    FROM $customer_view UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('customer_')))
)
SELECT 'customer_metrics' AS view_name, client_id AS entity_id, feature, feature_timestamp,
       if(is_whole, value, NULL)::BIGINT AS int_value, if(is_whole, NULL, value)::FLOAT AS float_value,
       false AS removed
FROM cells
WHERE feature_timestamp = DATE '2026-01-01' AND value IS DISTINCT FROM previous
