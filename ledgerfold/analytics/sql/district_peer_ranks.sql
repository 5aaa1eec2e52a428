-- Each client's 30-day inflow among those of the same district.
WITH inflows AS (
    SELECT client_id, district_id, coalesce(round(sum(amount) FILTER (type = 'CREDIT'), 2), 0) AS credit_amount
    FROM $client_entries
    WHERE district_id IS NOT NULL
    GROUP BY client_id, district_id
)
SELECT *, rank() OVER (PARTITION BY district_id ORDER BY credit_amount DESC) AS district_rank,
       cume_dist() OVER (PARTITION BY district_id ORDER BY credit_amount) AS peer_share,
       median(credit_amount) OVER (PARTITION BY district_id) AS district_median
FROM inflows
