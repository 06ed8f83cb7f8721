"""Spark SQL column expressions, plus a few recurrences that require NumPy."""
