SELECT file_name, line_no, f[1] AS checking_status, n[2] AS duration_months, f[3] AS credit_history,
       f[4] AS purpose, n[5] AS credit_amount, f[6] AS savings_status, f[7] AS employment_since,
       n[8] AS installment_rate, f[9] AS personal_status_sex, f[10] AS other_debtors,
       n[11] AS residence_since, f[12] AS property, n[13] AS age, f[14] AS other_installment_plans,
       f[15] AS housing, n[16] AS existing_credits, f[17] AS job, n[18] AS num_dependents,
       f[19] AS telephone, f[20] AS foreign_worker, is_default
FROM {{parsed_lines}}
WHERE is_accepted
