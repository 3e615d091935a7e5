"""Model selection: workflows, resampling-based evaluation and hyperparameter tuning."""
