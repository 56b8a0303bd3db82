SELECT loan_id, branch_id,
       (row_number() OVER (PARTITION BY branch_id ORDER BY pd_default DESC, loan_id))::INTEGER AS rank_no,
       pd_default, credit_amount
FROM {{scored_loans}}
WHERE is_default = 0
QUALIFY rank_no <= 20
