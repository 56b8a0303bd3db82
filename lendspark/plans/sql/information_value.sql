WITH bins AS (
    SELECT feature, bin_name, sum(1 - is_default)::BIGINT AS n_good, sum(is_default)::BIGINT AS n_defaults,
           (n_good + 0.5) / sum(n_good + 0.5) OVER (PARTITION BY feature) AS g,
           (n_defaults + 0.5) / sum(n_defaults + 0.5) OVER (PARTITION BY feature) AS d
    FROM {{binned_values}} JOIN {{loans}} ON id = loan_id AND source = 'loan'
    GROUP BY feature, bin_name
)
SELECT feature, bin_name, n_good, n_defaults, ln(g / d) AS woe,
       sum((g - d) * ln(g / d)) OVER (PARTITION BY feature) AS feature_iv
FROM bins
