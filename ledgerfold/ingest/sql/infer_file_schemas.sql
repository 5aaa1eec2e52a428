-- The narrowest type that holds all values of each delivered column.
WITH cells AS (
    SELECT table_name, line_id, line_no, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS text
    FROM $split_lines
), header AS (
    SELECT table_name, field_no, text AS column_name
    FROM cells
    WHERE line_no = 1
    QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name)
), kinds AS (
    SELECT table_name, field_no,
           CASE WHEN text SIMILAR TO '-?[0-9]+' AND try_cast(text AS INTEGER) IS NOT NULL THEN 'int'
                WHEN text SIMILAR TO '-?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN text SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'double'
                WHEN text SIMILAR TO '[0-9]{6} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
                     AND try_strptime('20' || text, '%Y%m%d %H:%M:%S') IS NOT NULL THEN 'timestamp'
                ELSE 'string'
           END AS kind
    FROM cells
    WHERE line_no <> 1 AND text <> ''
)
SELECT table_name, field_no, column_name,
       CASE WHEN bool_and(kind = 'int') THEN 'int'
            WHEN bool_and(kind IN ('int', 'bigint')) THEN 'bigint'
            WHEN bool_and(kind IN ('int', 'bigint', 'double')) THEN 'double'
            WHEN bool_and(kind = 'timestamp') THEN 'timestamp'
            ELSE 'string'
       END AS inferred_type,
       count(kind) AS value_count, count(*) FILTER (kind = 'string') AS string_count
FROM header LEFT JOIN kinds USING (table_name, field_no)
GROUP BY table_name, field_no, column_name
