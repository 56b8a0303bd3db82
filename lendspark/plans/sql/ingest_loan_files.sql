SELECT * FROM {{accepted_loans}}
