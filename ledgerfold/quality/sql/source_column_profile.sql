-- Statistics of every column of the source tables. Each row is taken apart by way of its JSON form.
WITH documents(table_name, document) AS (
    SELECT 'bank_account', to_json(t) FROM bank_account t
    UNION ALL SELECT 'bank_card', to_json(t) FROM bank_card t
    UNION ALL SELECT 'bank_client', to_json(t) FROM bank_client t
    UNION ALL SELECT 'bank_disp', to_json(t) FROM bank_disp t
    UNION ALL SELECT 'bank_district', to_json(t) FROM bank_district t
    UNION ALL SELECT 'bank_loan', to_json(t) FROM bank_loan t
    UNION ALL SELECT 'bank_order', to_json(t) FROM bank_order t
    UNION ALL SELECT 'bank_trans', to_json(t) FROM bank_trans t
), cells AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, document, (document ->> column_name) AS value
    FROM information_schema.columns LEFT JOIN documents USING (table_name)
    WHERE starts_with(table_name, 'bank_')
)
SELECT table_name, column_name, count(document) AS row_count, count(document) - count(value) AS null_count,
       count(DISTINCT if(value = '-0.0' AND NOT is_text, '0.0', value)) AS distinct_count,
       if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM cells
GROUP BY table_name, column_name, is_text
