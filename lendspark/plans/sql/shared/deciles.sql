WITH sorted AS (
    SELECT feature, list(number ORDER BY number) AS xs, count(*) - 1 AS last
    FROM {{loan_values}} WHERE number IS NOT NULL GROUP BY feature
)
SELECT feature,
       [xs[1 + last * k // 10] + (xs[1 + (last * k + 9) // 10] - xs[1 + last * k // 10]) * (last * k % 10) / 10
        FOR k IN range(1, 10)] AS edges
FROM sorted
