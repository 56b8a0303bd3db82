SELECT *, coalesce(target_raw = 2, false)::INTEGER AS is_default FROM loan_book
