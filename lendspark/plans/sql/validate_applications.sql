SELECT submission_id, feature, problem, number AS given_number, bound, code AS given_code
FROM {{completed_values}}
WHERE problem IS NOT NULL
