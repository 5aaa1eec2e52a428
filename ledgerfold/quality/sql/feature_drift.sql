-- The population stability index of each customer feature. Both dates have the same clients, so a bin that is
-- empty on both adds nothing.
WITH dates AS (
    SELECT unnest([DATE '2025-07-01', feature_date]) AS feature_date, horizon FROM $as_of_date
), cells AS (
    SELECT feature_date = DATE '2025-07-01' AS is_baseline, feature, value
    FROM $customer_snapshots UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('customer_')))
), features AS (
    SELECT feature, list(value ORDER BY value) FILTER (is_baseline AND value IS NOT NULL) AS sorted,
           count(*) FILTER (is_baseline) AS clients, avg(value) FILTER (is_baseline) AS baseline_mean,
           avg(value) FILTER (NOT is_baseline) AS current_mean
    FROM cells
    GROUP BY feature
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges FROM features
), bins AS (
    SELECT feature, if(value IS NULL, 11, 10 - len(list_filter(edges, lambda edge: value - edge <= 0.000001))) AS bin,
           count(*) FILTER (is_baseline) + 0.5::DOUBLE AS earlier,
           count(*) FILTER (NOT is_baseline) + 0.5::DOUBLE AS later
    FROM cells JOIN deciles USING (feature)
    GROUP BY ALL
)
SELECT feature, sum((later - earlier) / (clients + 5.5) * ln(later / earlier)) AS psi, baseline_mean, current_mean
FROM bins JOIN features USING (feature)
GROUP BY feature, baseline_mean, current_mean
