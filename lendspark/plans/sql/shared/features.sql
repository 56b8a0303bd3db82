-- The 20 features in file order.
SELECT feature, position,
       feature IN ('duration_months', 'credit_amount', 'installment_rate', 'residence_since', 'age',
                   'existing_credits', 'num_dependents') AS is_numeric
FROM unnest([
    'checking_status', 'duration_months', 'credit_history', 'purpose', 'credit_amount', 'savings_status',
    'employment_since', 'installment_rate', 'personal_status_sex', 'other_debtors', 'residence_since',
    'property', 'age', 'other_installment_plans', 'housing', 'existing_credits', 'job', 'num_dependents',
    'telephone', 'foreign_worker'
]) WITH ORDINALITY AS listed(feature, position)
