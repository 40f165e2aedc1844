"""CSV export ingestion."""
