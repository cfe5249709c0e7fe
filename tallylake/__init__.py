"""Spark pipelines for payment and stock price data, from raw topics to audited Gold tables."""

__version__ = "0.1.0"
