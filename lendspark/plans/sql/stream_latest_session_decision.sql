SELECT session_id, submission_id, submitted_at, pd_default, decision
FROM {{scored_submissions}}
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY submitted_at DESC, submission_id DESC) = 1
