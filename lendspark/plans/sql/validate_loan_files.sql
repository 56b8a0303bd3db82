SELECT file_name, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'too_long') AS n_too_long, count(*) FILTER (kind = 'bad_number') AS n_bad_number,
       count(*) FILTER (kind = 'short') AS n_short, count(*) FILTER (kind = 'complete') AS n_complete,
       min(line_no) FILTER (is_rejected) AS first_bad_line, first_bad_line IS NULL AS loadable
FROM {{parsed_lines}}
GROUP BY file_name
