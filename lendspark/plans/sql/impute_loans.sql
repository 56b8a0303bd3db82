SELECT id AS loan_id, * EXCLUDE (source, id) FROM {{completed_rows}} WHERE source = 'loan'
