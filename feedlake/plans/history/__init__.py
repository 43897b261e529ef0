"""Jobs that derive change history from full snapshots."""
