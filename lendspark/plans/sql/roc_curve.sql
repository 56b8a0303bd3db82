WITH points AS (
    SELECT run_name, threshold, tp, fp, n_pos, n_neg FROM {{thresholds}}
    WINDOW downwards AS (PARTITION BY run_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1 OR lead([pos, neg]) OVER downwards IS DISTINCT FROM [pos, neg]
    UNION
    SELECT run_name, 'infinity'::DOUBLE, 0, 0, n_pos, n_neg FROM {{thresholds}}
)
SELECT run_name, threshold, tp, fp, tp / nullif(n_pos, 0) AS tpr, fp / nullif(n_neg, 0) AS fpr FROM points
