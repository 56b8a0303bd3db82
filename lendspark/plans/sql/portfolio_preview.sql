SELECT * EXCLUDE (model_name, decision)
FROM {{scored_loans}}
WHERE purpose IN ('PU1', 'PU2', 'PU3', 'PU10') AND checking_status IN ('CK1', 'CK2')
ORDER BY loan_id
LIMIT 50
