-- The delivered lines with their fields. Cut at its quotes, a line has separators only in the odd pieces.
SELECT *,
       string_split(array_to_string(list_transform(
           string_split(line, '"'), lambda piece, i: if(i % 2 = 1, replace(piece, ';', chr(10)), piece)
       ), ''), chr(10)) AS fields
FROM export_lines
