"""Jobs that build API requests and fetch their replies."""
