SELECT filter_id, count(loan_id) AS n_loans, avg(is_default) AS default_rate, avg(pd_default) AS mean_pd
FROM saved_filters LEFT JOIN {{filtered_loans}} USING (filter_id)
GROUP BY filter_id
