SELECT id AS submission_id, * EXCLUDE (source, id) FROM {{completed_rows}} WHERE source = 'submission'
