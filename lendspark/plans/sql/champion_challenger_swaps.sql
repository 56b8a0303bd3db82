SELECT m.model_name, c.decision AS champion_decision, m.decision AS model_decision, count(*) AS n_loans,
       avg(is_default) AS default_rate, avg(c.pd_default) AS champion_mean_pd, avg(m.pd_default) AS model_mean_pd
FROM {{scored_loans}} c JOIN {{model_scores}} m USING (loan_id)
WHERE m.model_name <> 'champion'
GROUP BY ALL
