WITH given AS (SELECT * FROM {{loan_values}} WHERE number IS NOT NULL OR code IS NOT NULL),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.is_numeric,
           a.number AS x, b.number AS y, a.code AS code_a, b.code AS code_b
    FROM given a JOIN given b ON a.loan_id = b.loan_id AND a.is_numeric = b.is_numeric AND a.feature < b.feature
), observed AS (
    SELECT feature_a, feature_b, code_a, code_b, count(*) AS o FROM paired WHERE NOT is_numeric GROUP BY ALL
), expected AS (
    SELECT *, n_a::DOUBLE * n_b / n AS e
    FROM (SELECT feature_a, feature_b, code_a, sum(o) AS n_a FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT feature_a, feature_b, code_b, sum(o) AS n_b FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT feature_a, feature_b, sum(o)::BIGINT AS n FROM observed GROUP BY ALL)
), strengths AS (
    SELECT feature_a, feature_b, n,
           sqrt(sum((coalesce(o, 0) - e) ** 2 / e)
                / (n * nullif(least(count(DISTINCT code_a), count(DISTINCT code_b)) - 1, 0))) AS strength
    FROM expected NATURAL LEFT JOIN observed
    GROUP BY feature_a, feature_b, n
    UNION ALL
    SELECT feature_a, feature_b, count(*), CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
    FROM paired WHERE is_numeric
    GROUP BY feature_a, feature_b
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n, strength
FROM {{features}} a
JOIN {{features}} b ON a.is_numeric = b.is_numeric AND a.feature < b.feature
LEFT JOIN strengths s ON s.feature_a = a.feature AND s.feature_b = b.feature
