-- Each feature's limits and default.
WITH booked AS {{loan_values}},
modes AS (
    SELECT feature, code AS mode_code FROM booked WHERE code IS NOT NULL GROUP BY feature, code
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, code) = 1
)
SELECT feature, mode_code, min(number) AS low, median(number) AS middle, max(number) AS high,
       list(DISTINCT code) AS codes
FROM booked LEFT JOIN modes USING (feature)
GROUP BY feature, mode_code
