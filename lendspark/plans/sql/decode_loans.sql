WITH decoded AS (
    SELECT loan_id, feature, coalesce(nullif(meaning, '') || ' - ' || code, code) AS shown
    FROM {{loan_values}} LEFT JOIN code_labels USING (feature, code)
)
PIVOT decoded ON feature IN (
    'checking_status', 'credit_history', 'purpose', 'savings_status', 'employment_since',
    'personal_status_sex', 'other_debtors', 'property', 'other_installment_plans', 'housing', 'job',
    'telephone', 'foreign_worker'
) USING max(shown) GROUP BY loan_id
