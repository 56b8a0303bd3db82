SELECT decision, count(*) AS n_loans, count(*) FILTER (r.target_raw = 2) AS n_defaults,
       n_defaults / n_loans AS default_rate, avg(pd_default) AS mean_pd
FROM {{scored_loans}} JOIN {{standing_reports}} r USING (loan_id)
GROUP BY decision
