"""Readers for stored tables, provider API endpoints and raw response files."""
