"""Model training and retraining."""
