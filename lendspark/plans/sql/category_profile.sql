SELECT feature, code, coalesce(title, feature) AS title,
       coalesce(nullif(meaning, '') || ' - ' || code, code) AS display_text, n_loans,
       (row_number() OVER (PARTITION BY feature ORDER BY code))::INTEGER AS option_no,
       code = mode_code AS is_mode
FROM (SELECT feature, code, count(*) AS n_loans FROM {{loan_values}} WHERE code IS NOT NULL GROUP BY ALL)
JOIN {{form}} USING (feature)
LEFT JOIN feature_titles USING (feature)
LEFT JOIN code_labels USING (feature, code)
