SELECT f.feature, coalesce(any_value(title), f.feature) AS title, count(number) AS n_values,
       count(loan_id) - count(number) AS n_missing,
       min(number) AS min_value, median(number) AS median_value, max(number) AS max_value
FROM {{features}} f LEFT JOIN {{loan_values}} USING (feature) LEFT JOIN feature_titles USING (feature)
WHERE f.is_numeric
GROUP BY f.feature
