"""Structured Streaming jobs. Each takes a streaming DataFrame, from files or any other source, and starts a query.

Writes are keyed by micro-batch, so they are idempotent when Spark replays a batch after a restart. Rows can arrive
days late and must still be counted, so no job sets a watermark.
"""
