-- Per run and distinct score, the rows at it and at or above it.
SELECT run_name, pd_default AS threshold, sum(y_true)::BIGINT AS pos, sum(1 - y_true)::BIGINT AS neg,
       (sum(pos) OVER downwards)::BIGINT AS tp, (sum(neg) OVER downwards)::BIGINT AS fp,
       (sum(pos) OVER run)::BIGINT AS n_pos, (sum(neg) OVER run)::BIGINT AS n_neg
FROM {{usable_predictions}}
GROUP BY run_name, pd_default
WINDOW run AS (PARTITION BY run_name), downwards AS (PARTITION BY run_name ORDER BY pd_default DESC)
