"""Data splits, metrics, resampling, ensembling and hyperparameter search."""
