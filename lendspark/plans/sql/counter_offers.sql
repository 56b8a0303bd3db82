WITH unapproved AS (
    SELECT submission_id, number AS requested_amount,
           1 / (1 + exp(-(intercept + sum(contribution)))) AS pd_default,
           intercept + sum(contribution) FILTER (c.feature <> 'credit_amount') AS rest
    FROM {{submission_contributions}} c JOIN {{completed_values}} v USING (submission_id)
    WHERE v.feature = 'credit_amount'
    GROUP BY submission_id, number, intercept
    HAVING pd_default >= 0.20
), amounts AS (
    SELECT 50 * step AS amount, coef * (amount - center) / spread AS contribution
    FROM {{form}} JOIN model_terms USING (feature),
         generate_series(ceil(low / 50)::BIGINT, floor(high / 50)::BIGINT) AS steps(step)
    WHERE feature = 'credit_amount' AND model_name = 'champion'
)
SELECT submission_id, requested_amount, pd_default, max(amount) AS offer_amount,
       arg_max(1 / (1 + exp(-(rest + contribution))), amount) AS offer_pd
FROM unapproved
LEFT JOIN amounts ON amount < requested_amount AND 1 / (1 + exp(-(rest + contribution))) < 0.20
GROUP BY ALL
