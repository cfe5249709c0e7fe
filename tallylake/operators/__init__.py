"""Domain-independent DataFrame operators.

Each operator returns exact results and stays distributed across many tasks under heavy key skew.
"""
