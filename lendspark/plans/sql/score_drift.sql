WITH weekly AS (SELECT date_trunc('week', submitted_at)::DATE AS week_start, pd_default FROM {{scored_submissions}}),
stacked AS (
    SELECT *, 1 AS is_new FROM weekly
    UNION ALL
    SELECT week_start, pd_default, 0 FROM (SELECT DISTINCT week_start FROM weekly), {{scored_loans}}
), gaps AS (
    SELECT *, sum(is_new) OVER upwards / sum(is_new) OVER whole
              - sum(1 - is_new) OVER upwards / sum(1 - is_new) OVER whole AS gap
    FROM stacked
    WINDOW whole AS (PARTITION BY week_start), upwards AS (PARTITION BY week_start ORDER BY pd_default)
)
SELECT week_start, sum(is_new)::BIGINT AS n_submissions, avg(pd_default) FILTER (is_new = 1) AS mean_pd,
       median(pd_default) FILTER (is_new = 1) AS median_pd, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY week_start
