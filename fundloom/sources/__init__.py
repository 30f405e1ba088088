"""Readers and writers for delivered datasets, CSV files, mergeable Parquet tables and shared scratch storage."""
