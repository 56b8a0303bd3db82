SELECT *, CASE WHEN pd_default < 0.20 THEN 'Approve' WHEN pd_default < 0.35 THEN 'Manual Review'
               ELSE 'Decline' END AS decision
FROM {{submissions}} JOIN (
    SELECT submission_id, 1 / (1 + exp(-(intercept + sum(contribution ORDER BY feature)))) AS pd_default
    FROM {{submission_contributions}} GROUP BY submission_id, intercept
) USING (submission_id)
