SELECT term, term_no, feature, fill_value, center, spread FROM {{design}}
