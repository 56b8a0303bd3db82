SELECT feature, code, count(*) AS n_loans, sum(is_default)::BIGINT AS n_defaults,
       n_defaults / n_loans AS default_rate,
       (row_number() OVER (PARTITION BY feature ORDER BY default_rate DESC, code NULLS LAST))::INTEGER AS rank_no
FROM {{loans}} UNPIVOT INCLUDE NULLS (code FOR feature IN (purpose, housing, employment_since, checking_status))
GROUP BY feature, code
