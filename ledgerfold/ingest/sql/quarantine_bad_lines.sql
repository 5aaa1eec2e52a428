-- The first fault of each faulty line: the lowest reason, and for it the leftmost column.
WITH faults AS (
    SELECT *,
           CASE WHEN NOT is_complete THEN 1
                WHEN field_no = 1 AND text = '' THEN 2
                WHEN text <> '' AND value IS NULL THEN if(kind IN ('DATE', 'TIMESTAMP'), 4, 3)
           END AS fault
    FROM $delivered_cells
)
SELECT line_id, table_name, file_name, line_no,
       ['field_count', 'missing_id', 'bad_number', 'bad_date'][fault] AS reason,
       if(is_complete, column_name, NULL) AS column_name, line
FROM faults
WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY fault, field_no) = 1
