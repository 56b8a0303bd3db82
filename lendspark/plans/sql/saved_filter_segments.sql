WITH rates AS (
    SELECT filter_id, feature, code, count(*) AS n_loans, sum(is_default)::BIGINT AS n_defaults
    FROM {{filtered_loans}}
    UNPIVOT INCLUDE NULLS (code FOR feature IN (purpose, housing, employment_since, checking_status))
    GROUP BY filter_id, feature, code
)
SELECT filter_id, feature, code, coalesce(title, feature) AS title,
       CASE WHEN meaning <> '' THEN meaning || ' - ' || code ELSE code END AS display_text,
       n_loans, n_defaults, n_defaults / n_loans AS default_rate,
       (row_number() OVER (PARTITION BY filter_id, feature ORDER BY default_rate DESC, code NULLS LAST))::INTEGER
           AS rank_no
FROM rates LEFT JOIN feature_titles USING (feature) LEFT JOIN code_labels USING (feature, code)
