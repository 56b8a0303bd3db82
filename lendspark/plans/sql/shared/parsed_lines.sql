WITH split AS (
    SELECT *, [CASE WHEN field NOT IN ('NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN field END
               FOR field IN regexp_extract_all(line_text, '[^ \t\r]+')] AS f
    FROM loan_lines
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
               FOR field IN f] AS n
    FROM split
), checked AS (
    SELECT *, [i FOR i IN [2, 5, 8, 11, 13, 16, 18] IF f[i] IS NOT NULL AND n[i] IS NULL][1] AS bad_position
    FROM typed
)
SELECT *, coalesce(n[21] = 2, false)::INTEGER AS is_default,
       CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) > 21 THEN 'too_long'
            WHEN bad_position IS NOT NULL THEN 'bad_number' WHEN len(f) < 21 THEN 'short'
            ELSE 'complete' END AS kind,
       kind IN ('short', 'complete') AS is_accepted, kind IN ('too_long', 'bad_number') AS is_rejected
FROM checked
