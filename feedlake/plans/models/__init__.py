"""Jobs that build the silver and gold tables."""
