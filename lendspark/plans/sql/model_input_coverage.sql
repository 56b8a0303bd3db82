WITH inputs AS (
    SELECT model_name, feature, list(code) AS codes, min(center) AS center, min(spread) AS spread
    FROM model_terms GROUP BY ALL
), judged AS (
    SELECT model_name, feature, code, count(submission_id) FILTER (number IS NULL AND code IS NULL) AS missing,
           count(*) FILTER (abs(number - center) > 4 * spread OR NOT list_contains(codes, code)) AS unfamiliar
    FROM inputs LEFT JOIN {{submission_values}} USING (feature)
    GROUP BY ALL
)
SELECT model_name, feature, sum(missing)::BIGINT AS n_missing, sum(unfamiliar)::BIGINT AS n_unfamiliar,
       first(code ORDER BY unfamiliar DESC, code) FILTER (unfamiliar > 0) AS top_unfamiliar_code
FROM judged
GROUP BY ALL
