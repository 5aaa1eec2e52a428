-- Each client's birth date and age, also where the month is raised by 50.
WITH parts AS (
    SELECT client_id, birth_number[:2]::INT AS yy, birth_number[3:4]::INT AS mm, birth_number[5:6]::INT AS dd
    FROM bank_client
    WHERE birth_number[:6] SIMILAR TO '[0-9]{6}'
), births AS (
    SELECT client_id, mm > 50 AS month_raised,
           try_cast(concat_ws('-', yy + if(yy >= 54, 1900, 2000), mm - if(mm > 50, 50, 0), dd) AS DATE) AS birth_date
    FROM parts
)
SELECT client_id, birth_date, if(birth_date IS NULL, NULL, month_raised) AS month_raised,
       floor((DATE '2026-01-01' - birth_date) / 365.25)::BIGINT AS age_years
FROM bank_client LEFT JOIN births USING (client_id)
