"""Regressors per target: tree ensembles, penalised linear models, stacking and
sequence windows, all fitted with MLlib on distributed training frames."""
