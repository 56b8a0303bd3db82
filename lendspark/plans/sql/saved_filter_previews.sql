SELECT filter_id, (row_number() OVER (PARTITION BY filter_id ORDER BY loan_id))::INTEGER AS row_no,
       * EXCLUDE (filter_id, branch_id, opened_at, target_raw, model_name, decision)
FROM {{filtered_loans}}
QUALIFY row_no <= 50
