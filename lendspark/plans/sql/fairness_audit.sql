WITH members AS (
    SELECT *, unnest(['personal_status_sex', 'foreign_worker', 'age']) AS feature,
           unnest([personal_status_sex, foreign_worker,
                   CASE WHEN age < 25 THEN 'under_25' WHEN age < 60 THEN '25_to_59'
                        WHEN age >= 60 THEN '60_plus' END]) AS group_name
    FROM {{scored_loans}}
)
SELECT feature, group_name, count(*) AS n_loans, avg((decision = 'Approve')::INTEGER) AS approval_rate,
       approval_rate / nullif(first(approval_rate) OVER largest_first, 0) AS impact_ratio,
       avg((decision = 'Decline')::INTEGER) FILTER (is_default = 0) AS good_declined_rate,
       avg((decision = 'Approve')::INTEGER) FILTER (is_default = 1) AS default_approved_rate
FROM members
GROUP BY feature, group_name
WINDOW largest_first AS (PARTITION BY feature ORDER BY count(*) DESC, group_name NULLS LAST)
