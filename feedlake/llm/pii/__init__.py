"""Detect and redact PII. ``redaction`` is the entry point, and ``training`` builds its model."""
