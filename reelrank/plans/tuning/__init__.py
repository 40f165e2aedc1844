"""Hyperparameter tuning and evaluation."""
