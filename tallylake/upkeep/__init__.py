"""Maintenance jobs that rewrite tables in place: compaction and erasure."""
