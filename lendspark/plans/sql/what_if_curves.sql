WITH latest AS (
    SELECT submission_id FROM {{submissions}}
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY submitted_at DESC, submission_id DESC) = 1
)
SELECT submission_id, g.feature, point_no, grid_value,
       1 / (1 + exp(-(g.intercept + sum(if(c.feature = g.feature, replacement, contribution))))) AS pd_default
FROM latest JOIN {{submission_contributions}} c USING (submission_id), {{grid_contributions}} g
GROUP BY submission_id, g.feature, point_no, grid_value, g.intercept
