SELECT run_name, pct::INTEGER AS threshold_pct,
       count(*) FILTER (y_true = 0 AND pd_default < pct / 100) AS tn,
       count(*) FILTER (y_true = 0 AND pd_default >= pct / 100) AS fp,
       count(*) FILTER (y_true = 1 AND pd_default < pct / 100) AS fn,
       count(*) FILTER (y_true = 1 AND pd_default >= pct / 100) AS tp,
       (tn + tp) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       avg((pd_default - y_true) ** 2) AS brier
FROM {{usable_predictions}}, range(101) AS positions(pct)
GROUP BY run_name, pct
