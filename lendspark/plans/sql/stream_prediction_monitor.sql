SELECT * EXCLUDE ("precision", recall) FROM {{confusion}} WHERE threshold_pct IN (20, 35, 50)
