WITH kept AS (
    SELECT * FROM {{scored_loans}}
    WHERE purpose IN ('PU1', 'PU2', 'PU3', 'PU10') AND checking_status IN ('CK1', 'CK2')
), measured AS (
    SELECT *, min(x) OVER (PARTITION BY section_name) AS low, max(x) OVER (PARTITION BY section_name) AS high
    FROM kept, (VALUES ('pd_bin', pd_default), ('amount_bin', credit_amount)) AS measures(section_name, x)
    WHERE x IS NOT NULL
), items AS (
    SELECT section_name, if(low = high, 0, least(floor(30 * (x - low) / (high - low)), 29))::INTEGER::VARCHAR AS item,
           is_default, pd_default
    FROM measured
    UNION ALL
    SELECT section_name, item, is_default, pd_default
    FROM kept UNPIVOT INCLUDE NULLS (item FOR section_name IN (purpose, housing, employment_since, checking_status))
)
SELECT section_name, item, count(*) AS n_loans, avg(is_default) AS default_rate, avg(pd_default) AS mean_pd
FROM items
GROUP BY ALL
UNION ALL
SELECT 'total', 'all', count(*), avg(is_default), avg(pd_default) FROM kept
