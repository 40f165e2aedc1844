"""Rating predictions from the stored model, and their error metrics."""
