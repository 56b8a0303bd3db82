WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY pd_default DESC) AS place,
           count(*) OVER (PARTITION BY run_name) AS n
    FROM {{usable_predictions}}
), cutoffs AS (
    SELECT run_name, pct::INTEGER AS decline_pct, pd_default AS threshold, n
    FROM places JOIN range(5, 101, 5) AS steps(pct) ON place = (n * pct + 99) // 100
)
SELECT run_name, decline_pct, threshold AS cutoff, tp + fp AS n_declined, tp / nullif(n_pos, 0) AS capture_rate,
       (tp / (tp + fp)) / (nullif(n_pos, 0) / n) AS lift,
       (n_pos - tp) / nullif(n - tp - fp, 0) AS remaining_default_rate
FROM cutoffs JOIN {{thresholds}} USING (run_name, threshold)
