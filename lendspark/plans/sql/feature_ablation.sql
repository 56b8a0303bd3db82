WITH blanks AS (
    SELECT feature AS blanked, sum(coef * (fill_value - center) / spread ORDER BY code) AS replacement
    FROM model_terms WHERE model_name = 'champion' GROUP BY feature
), rescored AS (
    SELECT blanked, loan_id,
           1 / (1 + exp(-(intercept + sum(if(feature = blanked, replacement, contribution) ORDER BY feature)))) AS pd
    FROM {{loan_contributions}} JOIN risk_models USING (model_name), blanks
    WHERE model_name = 'champion'
    GROUP BY blanked, loan_id, intercept
), ranked AS (
    SELECT blanked, is_default, pd, pd_default,
           (rank() OVER original + count(*) OVER original) / 2 AS base_rank,
           (rank() OVER ablated + count(*) OVER ablated) / 2 AS ablated_rank
    FROM rescored JOIN {{scored_loans}} USING (loan_id)
    WINDOW original AS (PARTITION BY blanked ORDER BY pd_default), ablated AS (PARTITION BY blanked ORDER BY pd)
)
SELECT blanked AS feature,
       (avg(base_rank) FILTER (is_default = 1) - (sum(is_default) + 1) / 2)
           / nullif(sum(1 - is_default), 0) AS base_auc,
       (avg(ablated_rank) FILTER (is_default = 1) - (sum(is_default) + 1) / 2)
           / nullif(sum(1 - is_default), 0) AS ablated_auc,
       avg(abs(pd - pd_default)) AS mean_abs_change,
       count(*) FILTER ((pd < 0.20) <> (pd_default < 0.20) OR (pd < 0.35) <> (pd_default < 0.35))
           AS n_decisions_changed
FROM ranked
GROUP BY blanked
