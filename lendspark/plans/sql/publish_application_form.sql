SELECT feature, 'code' AS kind, code, count(*) AS n_loans,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS median_value, NULL::DOUBLE AS max_value
FROM {{loan_values}}
WHERE code IS NOT NULL
GROUP BY feature, code
UNION ALL
SELECT f.feature, 'number', NULL, count(number), min(number), median(number), max(number)
FROM {{features}} f LEFT JOIN {{loan_values}} USING (feature)
WHERE f.is_numeric
GROUP BY f.feature
