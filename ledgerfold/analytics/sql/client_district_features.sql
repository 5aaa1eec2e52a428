-- Each client with typed figures of the home district.
SELECT client_id, a2 AS district_name, a3 AS region, a4 AS inhabitants, a11 AS average_salary,
       CASE WHEN a12 SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN a13 - a12::DOUBLE END AS unemployment_change,
       CASE WHEN a15 SIMILAR TO '-?[0-9]+' THEN a16 - try_cast(a15 AS BIGINT) END AS crime_change,
       1000 * a16::DOUBLE / nullif(a4, 0) AS crimes_per_1000
FROM bank_client LEFT JOIN bank_district ON district_id = a1
