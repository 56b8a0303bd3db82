SELECT loan_id, coalesce(r.target_raw, l.target_raw) AS target_raw,
       coalesce(coalesce(r.target_raw, l.target_raw) = 2, false)::INTEGER AS is_default, report_id,
       coalesce((r.target_raw = 2)::INTEGER <> l.is_default, false) AS label_changed
FROM {{loans}} l LEFT JOIN {{standing_reports}} r USING (loan_id)
