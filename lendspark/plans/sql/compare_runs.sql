WITH once AS (
    SELECT * FROM {{usable_predictions}} WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_name, loan_id ORDER BY pd_default DESC, y_true DESC) = 1
), shared AS (
    SELECT r.run_name, loan_id, m.y_true, unnest(['run', 'main']) AS side,
           unnest([r.pd_default, m.pd_default]) AS score
    FROM once r JOIN once m USING (loan_id)
    WHERE m.run_name = 'main' AND r.run_name <> 'main'
), placed AS (
    -- The share of the other class that scores lower, ties counting half.
    SELECT *, (rank() OVER overall + count(*) OVER overall - rank() OVER own - count(*) OVER own) / 2
              / nullif(count(*) OVER (PARTITION BY run_name, side)
                       - count(*) OVER (PARTITION BY run_name, side, y_true), 0) AS placement
    FROM shared
    WINDOW overall AS (PARTITION BY run_name, side ORDER BY score),
           own AS (PARTITION BY run_name, side, y_true ORDER BY score)
)
SELECT run_name, count(*) AS n_shared, avg(r.placement) FILTER (y_true = 1) AS run_auc,
       avg(m.placement) FILTER (y_true = 1) AS main_auc,
       sqrt(var_samp(r.placement - m.placement) FILTER (y_true = 1) / sum(y_true)
            + var_samp(r.placement - m.placement) FILTER (y_true = 0) / sum(1 - y_true)) AS diff_se,
       count(*) FILTER ((r.score >= 0.5) <> (m.score >= 0.5)) AS n_flipped
FROM placed r JOIN placed m USING (run_name, loan_id, y_true)
WHERE r.side = 'run' AND m.side = 'main'
GROUP BY run_name
