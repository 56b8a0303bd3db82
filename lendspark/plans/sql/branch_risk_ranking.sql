WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM {{scored_loans}} WINDOW upwards AS (PARTITION BY branch_id ORDER BY pd_default)
)
SELECT branch_id, count(*) AS n_loans, avg(is_default) AS default_rate, avg(pd_default) AS mean_pd,
       coalesce(sum(pd_default * credit_amount), 0) AS amount_at_risk,
       (avg(mid_rank) FILTER (is_default = 1) - (sum(is_default) + 1) / 2)
           / nullif(sum(1 - is_default), 0) AS roc_auc,
       row_number() OVER (ORDER BY amount_at_risk DESC, branch_id NULLS LAST) AS rank_no
FROM ranked
GROUP BY branch_id
