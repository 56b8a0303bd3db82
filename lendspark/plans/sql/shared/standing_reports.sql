SELECT * FROM outcome_reports WHERE target_raw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC, report_id DESC) = 1
