WITH binned AS {{binned_values}},
dated AS (SELECT submission_id AS id, date_trunc('month', submitted_at)::DATE AS submitted_month FROM {{submissions}}),
stacked AS (
    SELECT submitted_month, binned.* FROM binned JOIN dated USING (id) WHERE source = 'submission'
    UNION ALL
    SELECT * FROM (SELECT DISTINCT submitted_month FROM dated), binned WHERE source = 'loan'
), shares AS (
    SELECT submitted_month, feature, bin_name, count(*) FILTER (source = 'submission') AS n,
           greatest(n / sum(n) OVER (PARTITION BY submitted_month, feature), 0.0001) AS a,
           greatest((count(*) - n) / (SELECT count(*) FROM loan_book), 0.0001) AS b
    FROM stacked
    GROUP BY submitted_month, feature, bin_name
)
SELECT submitted_month, feature, sum(n)::BIGINT AS n_submissions,
       coalesce(sum(n) FILTER (bin_name IS NULL), 0) / sum(n) AS missing_share, sum((a - b) * ln(a / b)) AS psi
FROM shares
GROUP BY ALL
