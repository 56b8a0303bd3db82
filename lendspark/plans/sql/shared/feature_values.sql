-- One row per loan or submission and feature. Non-finite numbers are null.
WITH wide AS (
    SELECT 'loan' AS source, loan_id AS id, * FROM loan_book
    UNION ALL BY NAME
    SELECT 'submission' AS source, submission_id AS id, * FROM {{submissions}}
)
SELECT source, id, feature, CASE WHEN isfinite(given) THEN given END AS number, NULL::VARCHAR AS code
FROM wide UNPIVOT INCLUDE NULLS (given FOR feature IN (
    duration_months, credit_amount, installment_rate, residence_since, age, existing_credits, num_dependents))
UNION ALL
SELECT source, id, feature, NULL, given
FROM wide UNPIVOT INCLUDE NULLS (given FOR feature IN (
    checking_status, credit_history, purpose, savings_status, employment_since, personal_status_sex,
    other_debtors, property, other_installment_plans, housing, job, telephone, foreign_worker))
