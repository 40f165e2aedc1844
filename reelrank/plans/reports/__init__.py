"""Summary statistics for ratings, users and genres."""
