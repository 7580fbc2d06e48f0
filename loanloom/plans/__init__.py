"""Batch jobs over the lender's tables.

Each function with the signature ``(spark, data_dir)`` is a standalone job: it reads the tables in
``data_dir``, writes any artifacts to a new directory under ``spark.checkpoint.dir`` and returns a
DataFrame. Each ``*_sql`` module provides DuckDB reference queries that independently verify the
results of the corresponding job module.
"""
