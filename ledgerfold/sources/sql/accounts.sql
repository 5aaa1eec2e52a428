-- The accounts with their opening day parsed.
SELECT *, CASE WHEN date SIMILAR TO '[0-9]{6}' THEN try_strptime('20' || date, '%Y%m%d')::DATE END AS opened_date
FROM bank_account
