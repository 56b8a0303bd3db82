SELECT * EXCLUDE (brier) FROM {{confusion}}
