SELECT submission_id, feature, position, is_numeric,
       coalesce(v.number, middle) AS number, coalesce(v.code, mode_code) AS code,
       v.number IS NULL AND v.code IS NULL AS is_filled,
       CASE WHEN v.number < low THEN 'below_range' WHEN v.number > high THEN 'above_range'
            WHEN NOT list_contains(codes, v.code) THEN 'unknown_code' END AS problem,
       CASE WHEN v.number < low THEN low WHEN v.number > high THEN high END AS bound
FROM {{submission_values}} v JOIN {{form}} USING (feature)
