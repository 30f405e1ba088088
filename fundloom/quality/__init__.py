"""Profiling and data quality checks for raw data. Every check is read-only and returns its findings as a DataFrame."""
