"""Structured Streaming jobs that consume a topic.

Each function starts a stream and returns its ``StreamingQuery``. All jobs resume from their
checkpoint and are idempotent, so replaying a micro-batch after a crash has no effect.
"""
