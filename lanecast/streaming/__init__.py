"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplication.

Readings can arrive days late and none may be dropped, so no stream uses a watermark. Spark's state
store would therefore grow unbounded, so each micro-batch is merged into the stream's table instead.
"""
