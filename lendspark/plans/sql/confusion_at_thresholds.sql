SELECT run_name, threshold_pct / 100 AS threshold, tn, fp, fn, tp, accuracy
FROM {{confusion}}
WHERE threshold_pct IN (20, 35, 50)
