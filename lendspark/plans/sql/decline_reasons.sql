WITH baseline AS (
    SELECT feature, avg(contribution) AS mean FROM {{loan_contributions}}
    WHERE model_name = 'champion' GROUP BY feature
), excesses AS (
    SELECT submission_id, feature, contribution - mean AS excess,
           1 / (1 + exp(-(intercept + sum(contribution) OVER (PARTITION BY submission_id)))) AS pd
    FROM {{submission_contributions}} JOIN baseline USING (feature)
)
SELECT submission_id,
       (row_number() OVER (PARTITION BY submission_id ORDER BY excess DESC, feature))::INTEGER AS reason_no,
       feature, excess
FROM excesses
WHERE pd >= 0.20 AND excess > 1e-9
QUALIFY reason_no <= 3
