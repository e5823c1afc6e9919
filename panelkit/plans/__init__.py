"""Batch jobs and reports.

A function that takes ``(spark, data_dir)`` is a complete job over the raw tables in ``data_dir``.
Jobs that write tables also take ``output_dir``, which defaults to a new scratch directory.
Each ``*_sql`` module holds the DuckDB reference queries that tests use to verify the matching job module.
"""
