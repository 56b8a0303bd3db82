SELECT submitted_at::DATE AS submitted_day, decision, count(*) AS n_submissions, avg(pd_default) AS mean_pd
FROM {{scored_submissions}}
WHERE received_at <= submitted_at + INTERVAL 24 HOUR
GROUP BY ALL
