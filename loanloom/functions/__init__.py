"""Scalar Spark SQL expression builders, and helpers for column names and types."""
