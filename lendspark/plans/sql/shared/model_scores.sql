SELECT model_name, loan_id, 1 / (1 + exp(-(intercept + sum(contribution ORDER BY feature)))) AS pd_default,
       CASE WHEN pd_default < 0.20 THEN 'Approve' WHEN pd_default < 0.35 THEN 'Manual Review'
            ELSE 'Decline' END AS decision
FROM {{loan_contributions}} JOIN risk_models USING (model_name)
GROUP BY model_name, loan_id, intercept
