WITH steps AS (
    SELECT submission_id, session_id, lag(submission_id) OVER attempts AS previous_submission_id,
           lag(decision) OVER attempts AS previous_decision, decision
    FROM {{scored_submissions}}
    WINDOW attempts AS (PARTITION BY session_id ORDER BY submitted_at, submission_id)
), completed AS {{completed_values}}
SELECT steps.*, string_agg(now.feature, ',' ORDER BY now.position) AS changed_features
FROM steps
JOIN completed now USING (submission_id)
JOIN completed earlier ON earlier.submission_id = previous_submission_id AND earlier.feature = now.feature
WHERE decision <> previous_decision AND (now.number <> earlier.number OR now.code <> earlier.code)
GROUP BY ALL
