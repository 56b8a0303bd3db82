SELECT feature, point_no::INTEGER AS point_no,
       (round_even((point_no * ((high - low) / 24) + low) / step, 0) * step)::BIGINT AS grid_value
FROM {{form}}
JOIN (VALUES ('credit_amount', 50), ('duration_months', 1), ('age', 1)) AS steps(feature, step) USING (feature),
     range(25) AS points(point_no)
