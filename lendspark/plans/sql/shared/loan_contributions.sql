SELECT model_name, loan_id, feature,
       sum(coef * (coalesce(number, (v.code = t.code)::INTEGER, fill_value) - center) / spread
           ORDER BY t.code) AS contribution
FROM {{loan_values}} v JOIN model_terms t USING (feature)
GROUP BY model_name, loan_id, feature
