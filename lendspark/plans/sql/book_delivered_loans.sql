SELECT row_number() OVER (ORDER BY file_name, line_no) AS loan_id,
       NULL::BIGINT AS branch_id, NULL::TIMESTAMP AS opened_at,
       * EXCLUDE (file_name, line_no, is_default, n) REPLACE (
           duration_months::INTEGER AS duration_months, credit_amount::INTEGER AS credit_amount,
           installment_rate::INTEGER AS installment_rate, residence_since::INTEGER AS residence_since,
           age::INTEGER AS age, existing_credits::INTEGER AS existing_credits,
           num_dependents::INTEGER AS num_dependents),
       n[21]::INTEGER AS target_raw, file_name, line_no
FROM {{accepted_loans}} JOIN (SELECT file_name, line_no, n FROM {{parsed_lines}}) USING (file_name, line_no)
WHERE len([i FOR i IN [2, 5, 8, 11, 13, 16, 18, 21] IF n[i] IS DISTINCT FROM try_cast(n[i] AS INTEGER)]) = 0
