"""Jobs that fit models to the season standings."""
