-- The newest complete line of each table and id.
SELECT * FROM $delivered_rows
WHERE is_complete AND id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY table_name, id)
