SELECT loan_id, is_default, count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_default)) AS weight
FROM {{loans}}
