"""Analytical queries, implemented as functions that take cleaned tables and return lazily evaluated DataFrames."""
