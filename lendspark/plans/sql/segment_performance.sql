WITH segments AS (
    SELECT loan_id, feature, code
    FROM loan_book UNPIVOT INCLUDE NULLS (code FOR feature IN (purpose, housing, employment_since, checking_status))
), ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM {{usable_predictions}} JOIN segments USING (loan_id)
    WINDOW upwards AS (PARTITION BY run_name, feature, code ORDER BY pd_default)
)
SELECT run_name, feature, code, count(*) AS n, avg(y_true) AS default_rate, avg(pd_default) AS mean_pd,
       avg((pd_default - y_true) ** 2) AS brier,
       (avg(mid_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / nullif(sum(1 - y_true), 0) AS roc_auc
FROM ranked
GROUP BY ALL
