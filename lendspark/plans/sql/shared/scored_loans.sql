SELECT * FROM {{loans}} JOIN {{model_scores}} USING (loan_id) WHERE model_name = 'champion'
