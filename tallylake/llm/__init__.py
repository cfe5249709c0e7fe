"""Operators that turn a raw corpus into training data for language models.

A document table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is
treated as empty, null or duplicate IDs are passed through, each input row produces one output row, other
columns are ignored regardless of name, and empty input produces empty output.
"""
