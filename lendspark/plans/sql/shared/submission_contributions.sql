SELECT submission_id, feature, intercept,
       sum(coef * (coalesce(number, (v.code = t.code)::INTEGER) - center) / spread
           ORDER BY t.code) AS contribution
FROM {{completed_values}} v JOIN model_terms t USING (feature) JOIN risk_models USING (model_name)
WHERE model_name = 'champion'
GROUP BY submission_id, feature, intercept
