WITH points AS {{grid_contributions}},
rests AS (
    SELECT varied.feature, sum(contribution) AS rest
    FROM {{loan_contributions}} c JOIN (SELECT DISTINCT feature FROM points) varied ON c.feature <> varied.feature
    WHERE model_name = 'champion'
    GROUP BY loan_id, varied.feature
), rescored AS (
    SELECT *, 1 / (1 + exp(-(intercept + rest + replacement))) AS pd FROM rests JOIN points USING (feature)
)
SELECT feature, point_no, grid_value, avg(pd) AS mean_pd, avg((pd < 0.20)::INTEGER) AS approve_share,
       avg((pd >= 0.35)::INTEGER) AS decline_share
FROM rescored
GROUP BY ALL
