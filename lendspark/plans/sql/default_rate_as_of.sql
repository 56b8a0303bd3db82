WITH months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS as_of_month FROM outcome_reports),
standing AS (
    SELECT as_of_month, loan_id, (target_raw = 2)::INTEGER AS reported
    FROM months JOIN outcome_reports ON received_at < as_of_month + INTERVAL 1 MONTH
    WHERE target_raw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_month, loan_id ORDER BY reported_at DESC, report_id DESC) = 1
), states AS (
    SELECT as_of_month, coalesce(reported, is_default) AS now,
           coalesce(lag(now) OVER (PARTITION BY loan_id ORDER BY as_of_month), is_default) AS earlier
    FROM (SELECT * FROM months, {{loans}}) LEFT JOIN standing USING (as_of_month, loan_id)
)
SELECT as_of_month, sum(now)::BIGINT AS n_defaults, avg(now) AS default_rate,
       count(*) FILTER (now > earlier) AS n_new_defaults, count(*) FILTER (now < earlier) AS n_cured
FROM states
GROUP BY as_of_month
