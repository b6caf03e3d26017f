"""Severity classifiers: input features, training, tuning, persistence and inference."""
