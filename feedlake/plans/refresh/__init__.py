"""Scheduled jobs that ingest provider data and rebuild the lake layers."""
