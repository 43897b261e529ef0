"""Reports on teams, seasons and data volume."""
