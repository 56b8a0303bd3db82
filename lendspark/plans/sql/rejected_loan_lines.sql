SELECT file_name, line_no, kind,
       CASE kind WHEN 'too_long' THEN len(f) || ' fields instead of 21'
                 ELSE feature || ' is not a number' END AS reason,
       line_text
FROM {{parsed_lines}} LEFT JOIN {{features}} ON position = bad_position
WHERE is_rejected
