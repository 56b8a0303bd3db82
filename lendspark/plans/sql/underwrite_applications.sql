SELECT submission_id, session_id, n_filled, violations, pd_default, decision
FROM {{scored_submissions}} JOIN (
    SELECT submission_id, (count(*) FILTER (is_filled))::INTEGER AS n_filled,
           coalesce(string_agg(feature, ',' ORDER BY position) FILTER (problem IS NOT NULL), '') AS violations
    FROM {{completed_values}} GROUP BY submission_id
) USING (submission_id)
