SELECT feature, point_no, grid_value, coef * (grid_value - center) / spread AS replacement, intercept
FROM {{grid}} JOIN model_terms USING (feature) JOIN risk_models USING (model_name)
WHERE model_name = 'champion'
