"""Column expressions for dates, numbers and text. All are built from native Spark functions."""
