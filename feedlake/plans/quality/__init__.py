"""Feed monitoring jobs and data quality checks for the loaded tables."""
