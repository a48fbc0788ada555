"""Predefined queries on the lending tables, each a function of ``(spark, data_dir)``.

Queries that write tables, reports or models take an optional ``output_dir``. If it is omitted, they
write to a scratch directory that exists for the lifetime of the Spark application.

The ``*_sql`` modules define equivalent queries in plain SQL for DuckDB. They document each
definition independently of Spark, and the tests compare the two implementations.
"""
