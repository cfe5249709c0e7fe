"""Structured Streaming jobs.

Each ``start_*`` function takes a warehouse and a stream of messages and returns the running query.
All jobs checkpoint their progress and are idempotent: replaying a micro-batch leaves their tables unchanged.
"""
