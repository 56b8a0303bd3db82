WITH below AS (
    SELECT pct::INTEGER AS pct, count(*) FILTER (pd_default < pct / 100) AS n,
           count(*) FILTER (pd_default < pct / 100 AND is_default = 1) AS bad,
           coalesce(sum(credit_amount) FILTER (pd_default < pct / 100), 0)::BIGINT AS amount,
           count(loan_id) AS n_all, count(*) FILTER (is_default = 1) AS bad_all
    FROM range(101) AS positions(pct) LEFT JOIN {{scored_loans}} ON true
    GROUP BY pct
)
SELECT l.pct AS low_pct, h.pct AS high_pct, l.n AS n_approve, h.n - l.n AS n_review, h.n_all - h.n AS n_decline,
       l.bad / nullif(n_approve, 0) AS approve_default_rate,
       (h.bad - l.bad) / nullif(n_review, 0) AS review_default_rate,
       (h.bad_all - h.bad) / nullif(n_decline, 0) AS decline_default_rate, l.amount AS approved_amount
FROM below l JOIN below h ON l.pct <= h.pct
