SELECT loan_id, is_default, (ntile(5) OVER (PARTITION BY is_default ORDER BY loan_id))::INTEGER AS fold
FROM {{loans}}
