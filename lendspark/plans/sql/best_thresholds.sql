WITH candidates AS (
    SELECT run_name, threshold, 5 * (n_pos - tp) + fp AS cost, tp * n_neg - fp * n_pos AS gap,
           n_pos * n_neg AS n_pairs
    FROM {{thresholds}}
    UNION
    SELECT run_name, 'infinity'::DOUBLE, 5 * n_pos, 0, n_pos * n_neg FROM {{thresholds}}
)
SELECT run_name, min(cost) AS min_cost, first(threshold ORDER BY cost, threshold DESC) AS cost_threshold,
       max(gap) / nullif(n_pairs, 0) AS ks,
       CASE WHEN n_pairs > 0 THEN first(threshold ORDER BY gap DESC, threshold DESC) END AS ks_threshold
FROM candidates
GROUP BY run_name, n_pairs
