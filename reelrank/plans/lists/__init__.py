"""Recommendation lists from the stored model, and their quality metrics."""
