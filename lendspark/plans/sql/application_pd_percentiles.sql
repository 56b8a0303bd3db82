WITH booked AS (
    SELECT pd_default, sum(count(*)) OVER upwards AS n, sum(sum(is_default)) OVER upwards AS n_defaults
    FROM {{scored_loans}} GROUP BY pd_default WINDOW upwards AS (ORDER BY pd_default)
)
SELECT submission_id, s.pd_default, coalesce(n, 0) / (SELECT count(*) FROM loan_book) AS safer_share,
       n_defaults / n AS safer_default_rate
FROM {{scored_submissions}} s ASOF LEFT JOIN booked ON s.pd_default > booked.pd_default
