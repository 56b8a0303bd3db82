SELECT id AS loan_id, feature, position, is_numeric, number, code
FROM {{feature_values}} JOIN {{features}} USING (feature)
WHERE source = 'loan'
