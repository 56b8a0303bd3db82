WITH named AS (
    SELECT model_name, if(is_numeric, 'num__' || feature, 'cat__' || feature || '_' || code) AS name, coef
    FROM model_terms JOIN {{features}} USING (feature)
)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY abs(coef) DESC, name))::INTEGER AS rank_no,
       name AS feature, coef, abs(coef) AS abs_coef
FROM named
