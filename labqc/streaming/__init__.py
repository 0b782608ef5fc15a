"""Streaming jobs that incrementally update a stored result.

Plates can arrive months late, so no job sets a watermark or drops late data. Each job produces the
same result as its batch counterpart regardless of micro-batch boundaries or arrival order, and
preserves exactly-once semantics across restarts.
"""
