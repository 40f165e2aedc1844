"""Movie catalog metadata."""
