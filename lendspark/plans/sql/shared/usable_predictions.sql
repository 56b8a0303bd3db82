SELECT * FROM predictions WHERE y_true IN (0, 1) AND pd_default BETWEEN 0 AND 1 AND NOT isnan(pd_default)
