"""Structured Streaming loads with exactly-once semantics across restarts.

Spark replays the last micro-batch after a failure, so every write in this package is idempotent.
Late data must be processed regardless of its delay, so none of the streams uses a watermark.
"""
