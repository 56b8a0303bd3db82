SELECT filter_id, l.*
FROM saved_filters JOIN {{scored_loans}} l
  ON (coalesce(len(purpose_codes), 0) = 0 OR list_contains(purpose_codes, purpose))
 AND (coalesce(len(housing_codes), 0) = 0 OR list_contains(housing_codes, housing))
 AND (coalesce(len(employment_since_codes), 0) = 0 OR list_contains(employment_since_codes, employment_since))
 AND (coalesce(len(checking_status_codes), 0) = 0 OR list_contains(checking_status_codes, checking_status))
