WITH ranked AS (
    SELECT *, date_trunc('month', opened_at)::DATE AS opened_month,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM {{scored_loans}} WHERE opened_at IS NOT NULL
    WINDOW upwards AS (PARTITION BY date_trunc('month', opened_at) ORDER BY pd_default)
)
SELECT opened_month, count(*) AS n_loans, avg(is_default) AS default_rate, avg(pd_default) AS mean_pd,
       avg((pd_default - is_default) ** 2) AS brier,
       (avg(mid_rank) FILTER (is_default = 1) - (sum(is_default) + 1) / 2)
           / nullif(sum(1 - is_default), 0) AS roc_auc,
       sum(sum(is_default)) OVER recent / sum(count(*)) OVER recent AS trailing_default_rate
FROM ranked
GROUP BY opened_month
WINDOW recent AS (ORDER BY opened_month RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW)
