"""Data quality checks, monitors and audits. Each returns its findings as a DataFrame."""
