-- One row per data line, with the map from each column's name to its readable text.
SELECT line_id, table_name, file_name, is_complete,
       any_value(value) FILTER (field_no = 1)::BIGINT AS id,
       map(list(column_name ORDER BY field_no), list(value ORDER BY field_no)) AS field
FROM $delivered_cells
GROUP BY line_id, table_name, file_name, is_complete
