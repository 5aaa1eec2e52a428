-- One row per data line and column of its table: the field's text, and as value that text if it is readable.
WITH layouts AS (
    SELECT table_name[6:] AS table_name, column_name, ordinal_position AS field_no,
           CASE WHEN column_name = 'date' THEN 'DATE'
                WHEN column_name IN ('issued', 'posted_at') THEN 'TIMESTAMP'
                ELSE data_type END AS kind,
           count(*) OVER (PARTITION BY table_name) AS column_count
    FROM information_schema.columns
    WHERE starts_with(table_name, 'bank_')
), cells AS (
    SELECT * EXCLUDE (fields), fields[field_no] AS text, len(fields) = column_count AS is_complete
    FROM $split_lines JOIN layouts USING (table_name)
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
SELECT *, CASE WHEN
    CASE kind
        WHEN 'INTEGER' THEN text SIMILAR TO '-?[0-9]+' AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN 'BIGINT' THEN text SIMILAR TO '-?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN text SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
        WHEN 'DATE' THEN text SIMILAR TO '[0-9]{6}' AND try_strptime('20' || text, '%Y%m%d') IS NOT NULL
        WHEN 'TIMESTAMP' THEN text SIMILAR TO '[0-9]{6} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
                              AND try_strptime('20' || text, '%Y%m%d %H:%M:%S') IS NOT NULL
        ELSE text <> ''
    END THEN text END AS value
FROM cells
