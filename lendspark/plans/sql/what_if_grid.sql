SELECT feature, coalesce(title, feature) AS title, point_no, grid_value
FROM {{grid}} LEFT JOIN feature_titles USING (feature)
