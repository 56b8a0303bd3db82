WITH scaled AS (
    SELECT loan_id, feature, (coalesce(number, fill_value) - center) / spread AS z
    FROM {{loan_values}} JOIN {{design}} USING (feature)
    WHERE is_numeric
), wide AS (
    PIVOT scaled ON feature IN (
        'duration_months', 'credit_amount', 'installment_rate', 'residence_since', 'age', 'existing_credits',
        'num_dependents'
    ) USING max(z) GROUP BY loan_id
)
SELECT wide.*, is_default FROM wide JOIN {{loans}} USING (loan_id)
