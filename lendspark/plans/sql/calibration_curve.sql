WITH sorted AS (
    SELECT run_name, list(pd_default ORDER BY pd_default) AS xs, count(*) - 1 AS last
    FROM {{usable_predictions}} GROUP BY run_name
), deciles AS (
    SELECT run_name,
           [xs[1 + last * k // 10] + (xs[1 + (last * k + 9) // 10] - xs[1 + last * k // 10]) * (last * k % 10) / 10
            FOR k IN range(1, 10)] AS edges
    FROM sorted
)
SELECT run_name, len([edge FOR edge IN edges IF edge < pd_default])::INTEGER AS bin_no, count(*) AS n,
       avg(pd_default) AS mean_pd, avg(y_true) AS default_rate
FROM {{usable_predictions}} JOIN deciles USING (run_name)
GROUP BY ALL
