SELECT source, id, feature,
       CASE WHEN number IS NULL THEN code
            ELSE coalesce(len([edge FOR edge IN edges IF edge < number]), 0)::VARCHAR END AS bin_name
FROM {{feature_values}} LEFT JOIN {{deciles}} USING (feature)
