SELECT run_name, y_true, pd_default, (pd_default >= 0.5)::INTEGER AS predicted_default FROM {{usable_predictions}}
