-- The Pearson correlation of every two customer features, over the clients who have both.
WITH cells AS (
    SELECT * FROM $customer_metrics UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('customer_')))
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.client_id = b.client_id AND a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY feature_a, feature_b
