SELECT DISTINCT * EXCLUDE (officer_note) FROM applications
