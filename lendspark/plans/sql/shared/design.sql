WITH booked AS (SELECT * FROM {{loan_values}} JOIN {{form}} USING (feature)),
terms AS (
    SELECT 'num__' || feature AS term, feature, NULL::VARCHAR AS code, position - 100 AS place,
           middle AS fill_value, avg(coalesce(number, middle)) AS center,
           coalesce(nullif(stddev_pop(coalesce(number, middle)), 0), 1) AS spread
    FROM booked WHERE is_numeric GROUP BY feature, position, middle
    UNION ALL
    SELECT DISTINCT 'cat__' || feature || '_' || code, feature, code, position, (code = mode_code)::DOUBLE, 0, 1
    FROM booked WHERE code IS NOT NULL
)
SELECT *, (row_number() OVER (ORDER BY place, code) - 1)::INTEGER AS term_no FROM terms
