WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           avg(y_true) OVER (PARTITION BY run_name ORDER BY pd_default DESC) AS precision_here
    FROM {{usable_predictions}} WINDOW upwards AS (PARTITION BY run_name ORDER BY pd_default)
)
SELECT run_name, count(*) AS n, avg(y_true) AS default_rate,
       (avg(mid_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / nullif(sum(1 - y_true), 0) AS roc_auc,
       coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS avg_precision,
       avg((pd_default - y_true) ** 2) AS brier,
       avg(((pd_default >= 0.2) = (y_true = 1))::INTEGER) AS accuracy_20,
       avg(((pd_default >= 0.35) = (y_true = 1))::INTEGER) AS accuracy_35,
       avg(((pd_default >= 0.5) = (y_true = 1))::INTEGER) AS accuracy_50
FROM ranked
GROUP BY run_name
