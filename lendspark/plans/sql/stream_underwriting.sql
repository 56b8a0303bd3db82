SELECT submission_id, pd_default, decision FROM {{scored_submissions}}
