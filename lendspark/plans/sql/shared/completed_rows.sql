-- Loans and submissions with the form's defaults in place of their missing values.
WITH filled AS (
    SELECT source, id, count(*) FILTER (number IS NULL AND code IS NULL) AS n_filled,
           map_from_entries(list((feature, coalesce(number, middle)))) AS n,
           map_from_entries(list((feature, coalesce(code, mode_code)))) AS c
    FROM {{feature_values}} JOIN {{form}} USING (feature)
    GROUP BY source, id
)
SELECT source, id, c['checking_status'] AS checking_status, n['duration_months'] AS duration_months,
       c['credit_history'] AS credit_history, c['purpose'] AS purpose, n['credit_amount'] AS credit_amount,
       c['savings_status'] AS savings_status, c['employment_since'] AS employment_since,
       n['installment_rate'] AS installment_rate, c['personal_status_sex'] AS personal_status_sex,
       c['other_debtors'] AS other_debtors, n['residence_since'] AS residence_since,
       c['property'] AS property, n['age'] AS age, c['other_installment_plans'] AS other_installment_plans,
       c['housing'] AS housing, n['existing_credits'] AS existing_credits, c['job'] AS job,
       n['num_dependents'] AS num_dependents, c['telephone'] AS telephone,
       c['foreign_worker'] AS foreign_worker, n_filled::INTEGER AS n_filled
FROM filled
