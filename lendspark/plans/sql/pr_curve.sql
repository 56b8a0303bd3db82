SELECT run_name, threshold, tp / (tp + fp) AS "precision", coalesce(tp / nullif(n_pos, 0), 1) AS recall
FROM {{thresholds}}
UNION
SELECT run_name, 'infinity'::DOUBLE, 1, 0 FROM {{usable_predictions}}
