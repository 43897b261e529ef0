"""Structured Streaming jobs that incrementally update tables as replies and snapshots arrive.

Rows can arrive days late and must still be processed, so these jobs do not use watermarks. Each stream
stores its state in tables, and a micro-batch reads only the state it affects. Batches are idempotent,
so they can be safely retried after a failure.

The ``start_*`` functions accept any streaming DataFrame and return the running query. The jobs call
them with a stored table as the source and wait until all available data has been processed.
"""
