SELECT id AS submission_id, feature, position, is_numeric, number, code
FROM {{feature_values}} JOIN {{features}} USING (feature)
WHERE source = 'submission'
