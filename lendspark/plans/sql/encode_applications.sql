SELECT submission_id, term_no, term, coalesce((number - center) / spread, 1) AS term_value
FROM {{completed_values}} v JOIN {{design}} d ON v.feature = d.feature AND v.code IS NOT DISTINCT FROM d.code
