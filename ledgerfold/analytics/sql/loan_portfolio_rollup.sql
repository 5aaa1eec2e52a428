-- Loan volume, active exposure and default rate at four levels of region and start year.
WITH levelled AS (
    SELECT unnest(['region_year', 'region', 'year', 'all']) AS level, a3, start_date, amount, status
    FROM $loans LEFT JOIN bank_account USING (account_id) LEFT JOIN bank_district ON district_id = a1
)
SELECT level, if(level LIKE 'region%', a3, NULL) AS region,
       if(level LIKE '%year', year(start_date), NULL)::INT AS start_year,
       count(*) AS loan_count, coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (status IN ('A', 'C')), 0) AS active_amount,
       avg((status IN ('B', 'D'))::INT) FILTER (status IN ('A', 'B', 'C', 'D')) AS default_rate
FROM levelled
GROUP BY ALL
