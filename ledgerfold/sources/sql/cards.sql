-- The cards with their day of issue parsed.
SELECT *,
       CASE WHEN issued SIMILAR TO '[0-9]{6} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
            THEN try_strptime('20' || issued, '%Y%m%d %H:%M:%S')::DATE END AS issue_date
FROM bank_card
