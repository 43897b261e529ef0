"""Data sinks. Readers never see partial writes, and stored data is never physically deleted."""
