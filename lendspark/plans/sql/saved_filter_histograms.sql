WITH measured AS (
    SELECT filter_id, measure, x, min(x) OVER own AS low, max(x) OVER own AS high
    FROM {{filtered_loans}},
         (VALUES ('pd_default', pd_default), ('credit_amount', credit_amount)) AS measures(measure, x)
    WHERE x IS NOT NULL
    WINDOW own AS (PARTITION BY filter_id, measure)
)
SELECT filter_id, measure, k::INTEGER AS bin_no, low + k * (high - low) / 30 AS bin_low,
       low + (k + 1) * (high - low) / 30 AS bin_high,
       count(*) FILTER (low = high OR k = least(floor(30 * (x - low) / (high - low)), 29)) AS n_loans
FROM measured, range(30) AS bins(k)
WHERE low < high OR k = 0
GROUP BY filter_id, measure, k, low, high
