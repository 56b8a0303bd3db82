SELECT grouping(purpose, housing, employment_since, checking_status)::INTEGER AS rolled_up,
       purpose, housing, employment_since, checking_status,
       count(*) AS n_loans, avg(is_default) AS default_rate, avg(pd_default) AS mean_pd,
       coalesce(sum(credit_amount), 0)::BIGINT AS total_amount,
       coalesce(sum(pd_default * credit_amount), 0) AS amount_at_risk
FROM {{scored_loans}}
GROUP BY CUBE (purpose, housing, employment_since, checking_status)
HAVING count(*) > 0
