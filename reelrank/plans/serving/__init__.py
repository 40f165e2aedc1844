"""Model deployment and serving."""
