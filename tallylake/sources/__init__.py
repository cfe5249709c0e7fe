"""Data sources and sinks: tables, the warehouse, message topics and scratch storage."""
