SELECT file_name, count(*) FILTER (is_accepted) AS n_accepted, count(*) FILTER (is_rejected) AS n_rejected,
       count(*) FILTER (is_accepted AND is_default = 1) AS n_defaults,
       coalesce(sum(n[5]) FILTER (is_accepted), 0) AS total_amount
FROM {{parsed_lines}}
WHERE kind <> 'blank'
GROUP BY file_name
