SELECT loan_id, is_default, pd_default, (pd_default >= 0.5)::INTEGER AS predicted_default, decision
FROM {{scored_loans}}
